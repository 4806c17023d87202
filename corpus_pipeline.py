"""Clean, deduplicate and pack a document corpus: each stage reads what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm import catalog, line_runs, packing, quality, simhash
from boxline.llm.tables import read_table, stored, unused_name
from boxline.session import scratch_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    verdict = unused_name(docs, "verdict")
    return docs.withColumn(verdict, quality.quality_verdict(F.col("text"), model)).where(F.col(verdict)["kept"]).drop(verdict)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many others share; the first document keeps its copy."""
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "line-runs"))
    runs.add_in_batches(docs, catalog.LINE_BATCHES)
    cleaned = line_runs.drop_shared_lines(docs, runs, catalog.LINE_DOCUMENTS, keep_first=True)
    return cleaned.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_component(docs, catalog.SHINGLE_WORDS, catalog.FINGERPRINT_RADIUS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents, assigned to training sequences."""
    return packing.pack_documents(docs, packing.word_tokens(F.col("text")), F.col("source"),
                                  F.xxhash64(F.lower("text")), catalog.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
