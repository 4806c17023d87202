"""Read a raw input from a data folder, whether it is stored as Parquet or as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxline.sources.scraper_csv import BOX_HEADERS, read_by_header
from boxline.sources.tables import SCHEMAS


def input_is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the folder holds ``<name>.csv`` (a file or a folder of files)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.csv")
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def read_input(spark: SparkSession, data_dir: str, name: str, files: list[str] | None = None) -> DataFrame:
    """One raw input with its explicit schema, from ``<name>.csv`` if that is there, else ``<name>.parquet``.

    With ``files``, only these files of it are read.
    """
    if input_is_csv(spark, data_dir, name):
        return read_by_header(spark, files or f"{data_dir.rstrip('/')}/{name}.csv", SCHEMAS[name], BOX_HEADERS if name == "box_scores" else None)
    return spark.read.schema(SCHEMAS[name]).parquet(*(files or [f"{data_dir.rstrip('/')}/{name}.parquet"]))
