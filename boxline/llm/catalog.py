"""Corpus queries with production settings; each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per input: documents, labels, pages, embeddings.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm import (byte_bpe, filter_audit, html_content, language_model, line_runs, packing, phrases, quality, simhash,
                         toxic_spans, url_rules, vector_search, warc)
from boxline.llm.tables import read_table
from boxline.session import scratch_dir

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
FINGERPRINT_RADIUS = 2
LINE_DOCUMENTS = 10
LINE_BATCHES = 10
NEIGHBOURS = 20
PHRASES = 2000
TOXIC_SCORE = 0.3

# Which hosts and paths are allowed or blocked whatever their pages' labels say.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document assigned to training sequences; copies and near copies, in any case, share a cluster."""
    docs = read_table(spark, data_dir, "documents").withColumn("text", F.lower("text"))
    sized = docs.select("doc_id", "source", packing.word_tokens(F.col("text")).alias("size"), *simhash.row_hashes())
    clustered = sized.join(simhash.row_components(docs, SHINGLE_WORDS, FINGERPRINT_RADIUS), ["row_hash", "row_check"])
    return packing.pack_documents(clustered, F.col("size"), F.col("source"), F.col("root"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality.quality_verdict(F.col("text"), model).alias("v")).select(
        "doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words", "v.base_failed", "v.kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicate_components(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_RADIUS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents or more hold them, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "line-runs"))
    runs.add_in_batches(docs, LINE_BATCHES)
    return line_runs.drop_shared_lines(docs, runs, LINE_DOCUMENTS).select(
        "doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the encoded and decoded texts, of every document."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(spark, F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, read back, and merged into one capture index."""
    folder = scratch_dir(spark, "archives")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), folder, datetime.now(timezone.utc))
    return warc.merge_captures(warc.read_archives(archives, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset", "length")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth one, by inner product."""
    found = vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0,
                                          NEIGHBOURS)
    return found.withColumnRenamed("id", "vec_id")


def id_group(groups: int) -> Column:
    """Which of ``groups`` parts of the documents a document belongs to, by the digits of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % groups


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, chosen by id, is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    group = id_group(7)
    scored = language_model.score_documents(docs, learned=group != 2, held_out=group == 3)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    costs = html_content.learn_tag_costs(pages)
    texts = pages.select("page_id", "url", html_content.extracted_text(F.col("html"), costs).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by the stated rules and by rules mined from labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select(
        "url", F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).alias("bad"))
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_rules(labelled))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove, repeat and cost in each language, in every order in which they can run."""
    found = filter_audit.audit_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.drop("filter")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of two to four words in each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), F.col("text"), F.col("lang"), PHRASES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, and where; a quarter of the labels, chosen by id, is not learned from."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = toxic_spans.score_documents(read_table(spark, data_dir, "documents"), labels, learned=id_group(4) != 2)
    return scored.select("doc_id", (id_group(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                         "spans")
