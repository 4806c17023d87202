"""Removal of lines that many documents share, against levelled sorted runs of line hashes.

Each batch of documents writes one run: the hashes of its lines, sorted, with the number of documents
that hold them.  When a level has gathered ``FAN_IN`` runs, they are merged into one run of the next
level, so a corpus of many batches stays in a few files per level, and adding a batch touches no earlier
run until its level is full.  Lines that enough documents share are then written to a table of their own,
and documents lose them by a join with it, in which Spark splits lines that very many documents hold.

Lines are compared without white space at their ends and with A-Z in lower case.  Hashes have 96 bits.

Defined results: a null or empty text is one empty line; a text that loses every line becomes empty;
documents that repeat in the input count each time and are cleaned alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.tables import stored, unused_name
from boxline.session import scratch_dir

FAN_IN = 8
WHITE_SPACE = " \t\n\v\f\r"
HASH = ["line_hash", "line_check"]


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_chars: int) -> Column:
    """For each line the hash pair of its key; null where the key has fewer than ``min_chars`` code points."""
    keys = F.transform(text_lines(text), lambda line: F.translate(
        F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(keys, lambda key: F.when(
        F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias(HASH[0]), F.hash(key).alias(HASH[1]))))


class LineRuns:
    """The runs in one folder, named by level and by the first and last batch that they cover.

    A merged run covers the batches of its parts, which stay in the folder; readers take the widest runs.
    A batch or merge that was stopped leaves no ``_SUCCESS`` file and is written again.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 1):
        self.spark, self.folder, self.min_chars = spark, folder.rstrip("/"), min_chars

    def live(self) -> list[tuple[int, int, int]]:
        """(level, first batch, last batch) of the runs that no other run covers."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        complete = [n for n in names if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{n}/_SUCCESS"))]
        runs = sorted(tuple(map(int, n.split("-")[1:])) for n in complete if n.startswith("run-"))
        return [r for r in runs if not any(o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in runs)]

    def read(self, runs: list[tuple[int, int, int]] | None = None) -> DataFrame:
        """Line hashes with their number of documents and smallest document id, over all runs."""
        paths = [self._path(r) for r in (self.live() if runs is None else runs)]
        return (self.spark.read.parquet(*paths).groupBy(*HASH)
                .agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc")))

    def add(self, docs: DataFrame, batch: int) -> None:
        """Write the run of a batch, unless it is there already, and merge full levels."""
        self._add_lines(self._lines(docs), batch)

    def add_in_batches(self, docs: DataFrame, batches: int) -> None:
        """Add documents as ``batches`` numbered batches, chosen by a hash of their id; texts are read once."""
        path = scratch_dir(self.spark, "batch-lines")
        lines = self._lines(docs).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
        lines.write.partitionBy("batch").parquet(path)
        written = self.spark.read.schema(lines.schema).parquet(path)
        for batch in range(batches):
            self._add_lines(written.where(F.col("batch") == batch), batch)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """The hashes of each document's distinct lines."""
        lines = docs.select("doc_id", F.explode(F.array_distinct(line_hashes(F.col("text"), self.min_chars))).alias("line"))
        return lines.where("line IS NOT NULL").select("doc_id", "line.*")

    def _add_lines(self, lines: DataFrame, batch: int) -> None:
        if not any(first <= batch <= last for _, first, last in self.live()):
            self._write(lines.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")), (0, batch, batch))
        level = 0
        while len(full := [r for r in self.live() if r[0] == level]) >= FAN_IN:
            self._write(self.read(full), (level + 1, full[0][1], full[-1][2]))
            level += 1

    def _path(self, run: tuple[int, int, int]) -> str:
        return f"{self.folder}/run-{run[0]}-{run[1]}-{run[2]}"

    def _write(self, counts: DataFrame, run: tuple[int, int, int]) -> None:
        counts.sortWithinPartitions(*HASH).write.mode("overwrite").parquet(self._path(run))


def drop_shared_lines(docs: DataFrame, runs: LineRuns, min_docs: int, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents of the runs hold.

    With ``keep_first``, the document with the smallest id keeps its copy of such a line.  Returns the
    columns of ``docs`` with the new text, and a struct column ``line_counts`` (``n_lines`` before,
    ``n_dropped``), whose name gains underscores if it is taken.
    """
    content = unused_name(docs, "content_hash")
    found = docs.select("doc_id", F.xxhash64("text").alias(content),
                        F.posexplode(line_hashes(F.col("text"), runs.min_chars)).alias("position", "line"))
    shared = stored(runs.read().where(F.col("n_docs") >= min_docs), "shared-lines")
    hits = (found.where("line IS NOT NULL")
            .select("doc_id", content, "position", F.col("line.line_hash"), F.col("line.line_check")).join(shared, HASH))
    if keep_first:
        hits = hits.where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    # Equal ids with equal texts share their positions, so a set of them serves every repeated row.
    dropped = (hits.groupBy(F.col("doc_id").alias("hit_id"), F.col(content).alias("hit_content"))
               .agg(F.collect_set("position").alias("hit_positions")))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.xxhash64("text").alias("own_content"))
    joined = keyed.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("hit_id")) & (F.col("own_content") == F.col("hit_content")), "left")
    lines = text_lines(F.col("doc.text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("hit_positions"))
    # The outer transform over one element splits the text once, not once for each line.
    rest = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: all_lines[i]), "\n"))[0]
    text = F.when(F.col("hit_positions").isNull(), F.coalesce(F.col("doc.text"), F.lit(""))).otherwise(rest)
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"),
                      F.coalesce(F.size("hit_positions"), F.lit(0)).cast("long").alias("n_dropped"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
                         counts.alias(unused_name(docs, "line_counts")))
