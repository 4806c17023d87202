"""Season standings kept current while results and corrections stream in.

Each micro-batch of game rows is added to a current-games table (see
``plans.store``).  The seasons it touches, including the old season of a game
that a correction moved, are then computed anew and replace their earlier
standings, so ranks stay exact within every season.  Stored rows are never
changed, so a batch that is replayed gives the same standings wherever it was
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxline.operators.game_features import game_outcomes
from boxline.operators.ingest import GAMES_COLUMNS, current_games
from boxline.operators.seasons import season_standings
from boxline.plans.store import BatchTable, check_owner, latest_version
from boxline.sources import GAMES_SCHEMA

STANDINGS_SCHEMA = ("PLAY_SEASON string, TEAM string, home_success double, away_success double, tot_success double, "
                    "home_avg_diff double, away_avg_diff double, tot_avg_diff double, rank int")


def games_table(spark: SparkSession, games_dir: str) -> BatchTable:
    return BatchTable(spark, games_dir, GAMES_SCHEMA, current_games)


def standings_table(spark: SparkSession, standings_dir: str) -> BatchTable:
    return BatchTable(spark, standings_dir, STANDINGS_SCHEMA + ", in_season boolean, version bigint", latest_version(["PLAY_SEASON"]))


def seasons_of(game_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """(game_id, play_season) for every season that the games ``ids`` have ever been filed under."""
    return game_rows.join(ids, "game_id", "left_semi").select("game_id", "play_season").distinct()


def games_of_seasons(game_rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """Current games of the seasons in column ``PLAY_SEASON``; only games ever filed there are reduced."""
    def within(rows: DataFrame) -> DataFrame:
        return rows.join(seasons, rows["play_season"].eqNullSafe(seasons["PLAY_SEASON"]), "left_semi")

    ids = within(game_rows).select("game_id").distinct()
    return within(current_games(game_rows.join(ids, "game_id", "left_semi")))


def touched_standings(games: BatchTable, number: int) -> DataFrame:
    """Standings of the seasons that a batch touched, and one marking row for each of these seasons."""
    rows = games.rows(until=number)
    seasons = seasons_of(rows, games.batch(number).select("game_id"))
    touched = seasons.select(F.col("play_season").alias("PLAY_SEASON")).distinct().checkpoint()
    now = games_of_seasons(rows, touched)
    standings = season_standings(game_outcomes(now)).withColumn("in_season", F.lit(True))
    marks = touched.withColumn("in_season", F.lit(False))
    return standings.unionByName(marks, allowMissingColumns=True).withColumn("version", F.lit(number).cast("bigint"))


def merge_games_batch(spark: SparkSession, batch: DataFrame, number: int, games_dir: str, standings_dir: str) -> None:
    """Apply one numbered batch of game rows to the current games and the standings."""
    games = games_table(spark, games_dir)
    games.add(number, lambda: batch.select(*GAMES_COLUMNS))
    standings_table(spark, standings_dir).add(number, lambda: touched_standings(games, number))


def start_standings_stream(spark: SparkSession, source_dir: str, games_dir: str, standings_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the results stream that maintains current games and standings."""
    check_owner(spark, games_table(spark, games_dir), checkpoint_dir)
    reader = spark.readStream.schema(GAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_games_batch(batch.sparkSession, batch, epoch_id, games_dir, standings_dir)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_standings(spark: SparkSession, standings_dir: str) -> DataFrame:
    """The current standings."""
    return standings_table(spark, standings_dir).read().where("in_season").drop("in_season", "version")
