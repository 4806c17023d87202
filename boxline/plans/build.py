"""Restartable refresh of the current inputs and all derived tables.

A run pins the input files, derives a snapshot id from their paths, sizes
and modification times, and writes every table under
``<out>/runs/<snapshot>/<table>``.  Each table is written by one Spark job
and skipped once it is complete, so a run stopped part way resumes where it
stopped and never mixes two snapshots.  Downstream tables are computed from
the written current tables, which also cuts their lineage.  The last step
publishes the snapshot: it adds one row to ``<out>/published``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.names import GAME_STATS_COLUMNS, GROUP_KEYS, SEASON_AVG_NAMES, TOTAL_NAMES
from boxline.operators import cleaning, game_features as gf, seasons
from boxline.plans.checks import quality_summary
from boxline.plans.inputs import Inputs
from boxline.plans.store import finished, folder_names, write_once


def team_season_stats_from_game_stats(stats: DataFrame) -> DataFrame:
    """Team-season averages rolled up from the feature table (one row per team-game)."""
    n = F.count(F.lit(1))
    return stats.groupBy(*GROUP_KEYS).agg(
        n.alias("games"),
        *[F.try_divide(F.sum(name), n).alias(SEASON_AVG_NAMES[name]) for name in TOTAL_NAMES])


def build_tables(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write every table of one snapshot (resuming a stopped run); return the snapshot id."""
    inp = Inputs(spark, data_dir, pinned=True)
    snapshot = inp.snapshot_id()
    base = f"{out_dir.rstrip('/')}/runs/{snapshot}"

    def write(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(write_once(spark, f"{base}/{name}", rows))

    box = write("current_box_scores", inp.current_box)
    games = write("current_games", inp.current_games)
    stats = write("game_stats", lambda: gf.build_game_stats(box, games))
    write("team_season_stats", lambda: team_season_stats_from_game_stats(stats))
    write("player_season_stats", lambda: seasons.player_season_stats(cleaning.clean_box_scores(box), games))
    write("season_standings", lambda: seasons.season_standings(gf.game_outcomes(games)))
    write("quality_summary", lambda: quality_summary(inp, box, games))
    if published_snapshot(spark, out_dir) != snapshot:
        number = len(folder_names(spark, f"{out_dir.rstrip('/')}/published"))
        row = spark.createDataFrame([(snapshot,)], "snapshot string").coalesce(1)
        write_once(spark, f"{out_dir.rstrip('/')}/published/{number:08d}", lambda: row)
    return snapshot


def published_snapshot(spark: SparkSession, out_dir: str) -> str | None:
    """The id of the snapshot published last."""
    folder = f"{out_dir.rstrip('/')}/published"
    for number in reversed(folder_names(spark, folder)):
        if complete := finished(spark, f"{folder}/{number}"):
            return spark.read.parquet(complete).first()["snapshot"]
    return None


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the last published snapshot."""
    snapshot = published_snapshot(spark, out_dir)
    if snapshot is None:
        raise FileNotFoundError(f"no published build under {out_dir}")
    return spark.read.parquet(finished(spark, f"{out_dir.rstrip('/')}/runs/{snapshot}/{name}"))


def feature_build_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the build and return the published game_stats."""
    build_tables(spark, data_dir, out_dir)
    return published_table(spark, out_dir, "game_stats").select(*GAME_STATS_COLUMNS)
