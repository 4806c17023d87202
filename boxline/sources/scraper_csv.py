"""Reader for CSV folders as the scraper writes them.

Columns are found by their header names, in any order; further columns are
ignored.  Box scores name three-pointers ``3PT`` and plus-minus ``+/-``
(``X3PT`` and ``X...`` after some tools rewrite headers); results use the
column names in upper case.  Text stays as delivered: only ``NA`` is missing,
empty text is not.

All files of a folder must list their columns in the same order; Spark stops
with an error at a file that doesn't.  A file whose text holds line breaks can't be
split, so each file is read by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxline.sources.tables import BOX_SCORES_SCHEMA

# Headers of box-score columns that aren't the column's name in upper case.
BOX_HEADERS = {"player_id": ["ID"], "fg3": ["3PT", "X3PT"], "tov": ["TO"], "plus_minus": ["+/-", "X..."]}


def read_by_header(spark: SparkSession, path: str | list[str], schema: StructType, headers: dict[str, list[str]] | None = None,
                   defaults: dict[str, object] | None = None) -> DataFrame:
    """Read CSV files into ``schema``, taking each column from the first of its ``headers`` that is there.

    A missing column takes its value from ``defaults``, or stops the job.
    """
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True)
           .option("escape", '"').option("inferSchema", False).csv(path))
    found = {name.strip().upper(): name for name in reversed(raw.columns)}
    columns = []
    for field in schema.fields:
        names = (headers or {}).get(field.name, []) + [field.name.upper()]
        header = next((found[n] for n in names if n in found), None)
        if header is not None:
            # The reader gives empty text as null, and nothing else.
            text = F.coalesce(F.col(f"`{header}`"), F.lit(""))
            value = F.when(text != "NA", text).try_cast(field.dataType)
        elif field.name in (defaults or {}):
            value = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            raise ValueError(f"{path} has no column {names[0]}")
        columns.append(value.alias(field.name))
    return raw.select(*columns)


def read_scraper_csv(spark: SparkSession, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Read a box-score export; ``loaded_at`` stamps files that have no LOADED_AT column."""
    return read_by_header(spark, path, BOX_SCORES_SCHEMA, BOX_HEADERS, {} if loaded_at is None else {"loaded_at": loaded_at})
