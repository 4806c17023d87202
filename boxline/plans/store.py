"""Tables that grow by whole folders, so that a job can be stopped anywhere and started again.

Nothing stored is ever changed or deleted.  A step writes its rows to a folder
of their own, and the folder counts once Spark has left its ``_SUCCESS`` file
there; a step that was stopped is written again, next to the unfinished
attempt, and one that had finished is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if the folder is missing."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def finished(spark: SparkSession, path: str) -> str | None:
    """The complete attempt among those written to ``path``, if there is one."""
    for attempt in folder_names(spark, path):
        if path_exists(spark, f"{path}/{attempt}/_SUCCESS"):
            return f"{path}/{attempt}"
    return None


def write_once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> str:
    """Write ``rows()`` under ``path`` unless a complete attempt is there; return that attempt's folder."""
    if finished(spark, path) is None:
        rows().write.parquet(f"{path}/{uuid.uuid4().hex}")
    return finished(spark, path)


class BatchTable:
    """A current-state table kept as one ordinary Parquet folder for each numbered batch.

    ``reduce`` brings old and new rows of the same keys down to the current ones.  It is applied to a
    batch before it is written, and to the batches together when the table is read.  Jobs that need
    only some keys select them from ``rows`` first and reduce what is left.  ``reduce_batch`` may stand in
    for it at a batch: a cheaper step that leaves some work to the reading, such as removing repeats.

    A table of very many batches is made shorter by :func:`rewrite_tables`, a plain job to run now and then.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, reduce: Callable[[DataFrame], DataFrame],
                 reduce_batch: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.folder, self.schema, self.reduce = spark, folder.rstrip("/"), schema, reduce
        self.reduce_batch = reduce_batch or reduce

    def batches(self, until: int | None = None) -> dict[int, str]:
        """Folders of the complete batches by number, all of them or those up to ``until``."""
        numbers = sorted(int(name.removeprefix("batch-")) for name in folder_names(self.spark, self.folder) if name.startswith("batch-"))
        found = {n: finished(self.spark, self._path(n)) for n in numbers if until is None or n <= until}
        return {n: path for n, path in found.items() if path}

    def rows(self, until: int | None = None) -> DataFrame:
        """The stored rows, replaced ones included."""
        return self._load(list(self.batches(until).values()))

    def read(self, until: int | None = None) -> DataFrame:
        """The current rows, or those that were current after a batch."""
        return self.reduce(self.rows(until))

    def batch(self, number: int) -> DataFrame:
        """The rows that one batch brought."""
        path = finished(self.spark, self._path(number))
        return self._load([path] if path else [])

    def add(self, number: int, rows: Callable[[], DataFrame]) -> None:
        """Write a batch unless it is there already."""
        write_once(self.spark, self._path(number), lambda: self.reduce_batch(rows()))

    def next_batch(self) -> int:
        """The number after the last complete batch."""
        return max(self.batches(), default=-1) + 1

    def _path(self, number: int) -> str:
        return f"{self.folder}/batch-{number}"

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def rewrite_tables(tables: dict[str, BatchTable]) -> None:
    """Write the current rows of a job's tables to new folders, each as one batch with the last batch's number.

    ``tables`` maps each new folder to the table it replaces; the job goes on with the new folders.  All
    tables must have come equally far: finish a job that was stopped within a batch first.
    """
    lasts = {table.next_batch() - 1 for table in tables.values()}
    if len(lasts) != 1 or -1 in lasts:
        raise ValueError("the tables do not end with the same batch")
    for folder, table in tables.items():
        BatchTable(table.spark, folder, table.schema, table.reduce).add(max(lasts), table.rows)


def latest_version(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A reduction to the rows of the largest ``version`` of each key, null keys included.

    The largest versions, one small row for each key, are joined back, so a key with many rows isn't
    gathered in one task.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*[F.col(k).alias(f"newest_{k}") for k in key]).agg(F.max("version").alias("newest_version"))
        same = F.col("version") == F.col("newest_version")
        for k in key:
            same = same & F.col(k).eqNullSafe(F.col(f"newest_{k}"))
        return rows.join(newest, same, "left_semi")

    return reduce


def check_owner(spark: SparkSession, table: BatchTable, checkpoint_dir: str) -> None:
    """Refuse a stream that starts from scratch on a table that already holds another stream's batches."""
    if table.batches() and not path_exists(spark, f"{checkpoint_dir}/offsets"):
        raise ValueError(f"{table.folder} holds batches of a stream whose progress is not in {checkpoint_dir}")
