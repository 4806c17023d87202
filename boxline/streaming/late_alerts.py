"""Alerts for results whose box score is overdue, raised while results and box scores stream in.

One stream reads both tables.  Each batch is stored as ordinary Parquet folders: the results it brought, the team-games whose
box scores it brought, and how far either table has come.  What both tables have passed can't change any more, because
rows arrive in the order of ``loaded_at``.  So a batch decides exactly the deadlines between the point that was passed
before it and the one that is passed now, and no alert is raised twice however the tables are split into batches.

Nothing stored is changed: a batch that was stopped is finished or written again, and gives the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxline.operators.ingest import GAMES_COLUMNS, current_games
from boxline.plans.store import finished, folder_names, write_once
from boxline.sources import BOX_SCORES_SCHEMA, GAMES_SCHEMA

HOURS = 24
ALERTS_SCHEMA = "game_id bigint, team string, play_season string, game_date date, due_at timestamp"
ARRIVALS_SCHEMA = "game_id bigint, team string, loaded_at timestamp"
PROGRESS_SCHEMA = "games_until timestamp, box_scores_until timestamp"


class AlertTables:
    """The stored batches of one alert stream: results, arrivals, progress and alerts."""

    def __init__(self, spark: SparkSession, folder: str, hours: int = HOURS):
        self.spark, self.folder, self.hours = spark, folder.rstrip("/"), hours

    def read(self, table: str, schema, until: int | None = None) -> DataFrame:
        """A table's rows of all batches, or of those up to ``until``."""
        numbers = sorted(map(int, folder_names(self.spark, f"{self.folder}/{table}")))
        paths = [finished(self.spark, f"{self.folder}/{table}/{n}") for n in numbers if until is None or n <= until]
        paths = [path for path in paths if path]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def passed(self, batch: int):
        """The time that both tables have passed after a batch; None before both have begun."""
        return self.read("progress", PROGRESS_SCHEMA, batch).agg(F.max("games_until"), F.max("box_scores_until")).select(
            F.when(F.col("max(games_until)").isNotNull() & F.col("max(box_scores_until)").isNotNull(),
                   F.least("max(games_until)", "max(box_scores_until)"))).first()[0]

    def add(self, batch: int, games: DataFrame, box_scores: DataFrame) -> None:
        """Store the rows of a numbered batch and raise the alerts that it decides."""
        store = lambda table, rows: write_once(self.spark, f"{self.folder}/{table}/{batch}", lambda: rows)
        store("results", games.where("home_team_score IS NOT NULL AND visit_team_score IS NOT NULL").select(*GAMES_COLUMNS))
        store("arrivals", box_scores.groupBy("game_id", "team").agg(F.min("loaded_at").alias("loaded_at")))
        until = lambda rows, name: rows.agg(F.max("loaded_at").alias(name))
        store("progress", until(games, "games_until").unionByName(until(box_scores, "box_scores_until"), allowMissingColumns=True))
        write_once(self.spark, f"{self.folder}/alerts/{batch}", lambda: self.decided(batch))

    def decided(self, batch: int) -> DataFrame:
        """Alerts whose deadline both tables passed with this batch."""
        before, now = self.passed(batch - 1), self.passed(batch)
        if now is None or now == before:
            return self.spark.createDataFrame([], ALERTS_SCHEMA)
        wait = F.expr(f"INTERVAL {self.hours} HOURS")
        due = F.col("loaded_at") + wait
        results = self.read("results", GAMES_SCHEMA, batch)
        started = results.where(due >= before) if before is not None else results
        first = F.col("loaded_at") == F.col("first_loaded_at")
        firsts = started.groupBy("game_id").agg(F.min("loaded_at").alias("first_loaded_at"))
        known = current_games(started.join(firsts, "game_id").where(first)).where(due < now)
        if before is not None:  # a correction of a result whose deadline has passed starts no new one
            known = known.join(results.where(due < before).select("game_id"), "game_id", "left_anti")
        sides = known.select("game_id", F.explode(F.array_distinct(F.array("home_team", "visit_team"))).alias("team"), "play_season", "game_date",
                             due.alias("due_at"))
        arrived = self.read("arrivals", ARRIVALS_SCHEMA, batch).where(F.col("loaded_at") < now)
        in_time = ((sides["game_id"] == arrived["game_id"]) & (sides["team"] == arrived["team"]) & (arrived["loaded_at"] <= sides["due_at"]))
        return sides.join(arrived, in_time, "left_anti")


def start_alert_stream(spark: SparkSession, games_dir: str, box_scores_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, hours: int = HOURS) -> StreamingQuery:
    """Start the stream that reads both folders and writes alerts below ``table_dir``.

    New files must come in the order of ``loaded_at``.  With ``available_now`` the query processes what has arrived and
    stops; the next start goes on from there.
    """
    games = spark.readStream.schema(GAMES_SCHEMA).parquet(games_dir).select(F.struct(*GAMES_COLUMNS).alias("game"))
    box = spark.readStream.schema(BOX_SCORES_SCHEMA).parquet(box_scores_dir).select(F.struct("game_id", "team", "loaded_at").alias("line"))
    both = games.unionByName(box, allowMissingColumns=True)

    def apply(batch: DataFrame, number: int) -> None:
        AlertTables(batch.sparkSession, table_dir, hours).add(
            number, batch.where("game IS NOT NULL").select("game.*"), batch.where("line IS NOT NULL").select("line.*"))

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return AlertTables(spark, table_dir).read("alerts", ALERTS_SCHEMA)


# Reference SQL (DuckDB dialect): the alerts once both tables have arrived in full.
LATE_BOX_SCORE_ALERT_SQL = """
WITH results AS (
  SELECT *, loaded_at + INTERVAL 24 HOURS AS due_at, row_number() OVER (
      PARTITION BY game_id
      ORDER BY loaded_at, home_team_score DESC, visit_team_score DESC, play_season DESC NULLS LAST, game_date DESC NULLS LAST,
               home_team DESC NULLS LAST, visit_team DESC NULLS LAST) AS earliest
  FROM games WHERE home_team_score IS NOT NULL AND visit_team_score IS NOT NULL AND game_id IS NOT NULL
),
sides AS (
  SELECT game_id, home_team AS team, play_season, game_date, due_at FROM results WHERE earliest = 1
  UNION
  SELECT game_id, visit_team, play_season, game_date, due_at FROM results WHERE earliest = 1
)
SELECT * FROM sides s
WHERE due_at < (SELECT max(loaded_at) FROM games) AND due_at < (SELECT max(loaded_at) FROM box_scores)
  AND NOT EXISTS (SELECT 1 FROM box_scores b WHERE b.game_id = s.game_id AND b.team = s.team AND b.loaded_at <= s.due_at)"""
