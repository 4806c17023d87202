"""Current box-score table maintained from a stream of deliveries.

The stream reads new parquet files of box-score lines with a fixed schema.
Each micro-batch is reduced to its latest delivery per team-game and stored in
a folder of its own (see ``plans.store``).  Readers keep, per team-game, only the
rows of the newest load time, so an older delivery arriving late changes
nothing, and remove exact repeats, which may also lie in different batches.  Progress lives in the stream's checkpoint; a batch replayed after a
failure or restart finds its folder or writes it again, and is neither lost nor
applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxline.operators.ingest import current_box_scores, latest_deliveries
from boxline.plans.store import BatchTable, check_owner
from boxline.sources import BOX_SCORES_SCHEMA


def current_box_table(spark: SparkSession, table_dir: str) -> BatchTable:
    return BatchTable(spark, table_dir, BOX_SCORES_SCHEMA, current_box_scores, latest_deliveries)


def start_box_score_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the current table at ``table_dir``.

    With ``available_now`` the query processes what has arrived and stops,
    which suits scheduled runs; otherwise it runs continuously.  A table
    belongs to the stream whose progress ``checkpoint_dir`` holds.
    """
    check_owner(spark, current_box_table(spark, table_dir), checkpoint_dir)
    reader = spark.readStream.schema(BOX_SCORES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        current_box_table(batch.sparkSession, table_dir).add(epoch_id, lambda: batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_box_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current box-score table with its original columns."""
    return current_box_table(spark, table_dir).read()
