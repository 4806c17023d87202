"""Keep a stored game_stats table current from newly loaded rows.

A run takes the box-score and game rows loaded after those it has stored.
It keeps team-game totals, not player lines, so the text of a delivery is
parsed once.  The team-seasons that the new rows touch are those of every team
with box scores in a touched game, in the game's current season and, if a
correction moved it, in its previous one.  They, and only they, are computed
anew from the stored totals and replace their earlier rows.

Each step writes a folder of its own (see ``plans.store``) and reads only
finished ones, so a refresh that was stopped is completed by the next.  How far
each input has been read is kept as two small rows for each run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxline.names import GAME_STATS_COLUMNS, GROUP_KEYS
from boxline.operators.cleaning import clean_box_scores
from boxline.operators.game_features import TEAM_GAME_COLUMNS, game_stats, team_game_rows, team_game_totals
from boxline.operators.ingest import GAMES_COLUMNS, current_box_scores, current_games
from boxline.plans.store import BatchTable, latest_version
from boxline.sources import GAMES_SCHEMA
from boxline.streaming.standings import games_of_seasons, seasons_of

COLUMN_TYPES = {"PLAY_SEASON": "string", "TEAM": "string", "GAME_ID": "bigint", "Is_Hosting": "int", "Is_Winner": "int",
                   "game_diff": "bigint", "Players_counter": "bigint"}


def _schema(columns: list[str], *more: str) -> str:
    return ", ".join([*(f"{c} {COLUMN_TYPES.get(c, 'double')}" for c in columns), *more])


def latest_totals(totals: DataFrame) -> DataFrame:
    """The totals of the latest delivery of each team-game."""
    latest = F.max("loaded_at").over(Window.partitionBy("GAME_ID", "TEAM"))
    return (totals.select("*", latest.alias("latest_load")).where(F.col("loaded_at") == F.col("latest_load"))
            .drop("latest_load"))


def delivered_totals(box_scores: DataFrame) -> DataFrame:
    """Totals of each team-game's latest delivery; null totals where nobody played, to replace earlier ones.

    Lines of players who didn't play stay in, without numbers, so that one pass gives the totals and the load times.
    """
    lines = clean_box_scores(current_box_scores(box_scores), unplayed=True)
    totals = team_game_totals(lines, F.max("loaded_at").alias("loaded_at"), F.count("MIN").alias("played"))
    return totals.select("GAME_ID", "TEAM", *[F.when(F.col("played") > 0, F.col(c)).alias(c) for c in TEAM_GAME_COLUMNS[2:]], "loaded_at")


class GameStatsStore:
    """The tables behind the incrementally maintained feature table."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.totals = BatchTable(spark, f"{root}/team_game_totals", _schema(TEAM_GAME_COLUMNS, "loaded_at timestamp"), latest_totals)
        self.games = BatchTable(spark, f"{root}/games", GAMES_SCHEMA, current_games)
        self.stats = BatchTable(spark, f"{root}/game_stats", _schema(GAME_STATS_COLUMNS, "version int"), latest_version(GROUP_KEYS))
        self.progress = BatchTable(spark, f"{root}/progress", "box_scores_until timestamp, games_until timestamp", lambda rows: rows)

    def read_game_stats(self) -> DataFrame:
        # A row without a game marks a team-season that was computed, whether it has games left or not.
        return self.stats.read().where("GAME_ID IS NOT NULL").select(*GAME_STATS_COLUMNS)


def _loaded_since(rows: DataFrame, mark: datetime | None, until: str | None) -> DataFrame:
    if mark is not None:
        rows = rows.where(F.col("loaded_at") > F.lit(mark))
    if until is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    return rows


def touched_team_seasons(store: GameStatsStore, number: int) -> DataFrame:
    """(PLAY_SEASON, TEAM) whose feature rows a batch may change.

    Every season and team that a touched game has ever had counts, so no stored row has to be reduced first.
    """
    ids = store.totals.batch(number).select(F.col("GAME_ID").alias("game_id")).union(store.games.batch(number).select("game_id")).distinct()
    seasons = seasons_of(store.games.rows(until=number), ids)
    teams = store.totals.rows(until=number).select(F.col("GAME_ID").alias("game_id"), "TEAM").join(ids, "game_id", "left_semi")
    return teams.join(seasons, "game_id").select(F.col("play_season").alias("PLAY_SEASON"), "TEAM").distinct()


def refresh_game_stats(spark: SparkSession, box_scores: DataFrame, games: DataFrame, store_root: str,
                       until: str | None = None) -> int | None:
    """One incremental run; returns its number, or None when there is nothing new.

    ``until`` (a timestamp text) bounds the rows taken, for catching up in
    steps; by default everything loaded since the last run is taken.
    """
    store = GameStatsStore(spark, store_root)
    number = store.stats.next_batch()
    box_mark, games_mark = store.progress.rows(until=number - 1).agg(F.max("box_scores_until"), F.max("games_until")).first()
    new_box = _loaded_since(box_scores, box_mark, until)
    new_games = _loaded_since(games, games_mark, until).select(*GAMES_COLUMNS)
    begun = store.totals.next_batch() > number
    # Results are the smaller table, and usually have new rows whenever box scores do.
    if not begun and new_games.isEmpty() and new_box.isEmpty():
        return None
    store.totals.add(number, lambda: delivered_totals(new_box))
    store.games.add(number, lambda: new_games)
    store.progress.add(number, lambda: store.totals.batch(number).agg(F.max("loaded_at").alias("box_scores_until")).unionByName(
        store.games.batch(number).agg(F.max("loaded_at").alias("games_until")), allowMissingColumns=True))
    store.stats.add(number, lambda: recomputed(store, number))
    return number


def recomputed(store: GameStatsStore, number: int) -> DataFrame:
    """Feature rows of the team-seasons that a batch touched, and one marking row for each."""
    touched = touched_team_seasons(store, number).checkpoint()
    games = games_of_seasons(store.games.rows(until=number), touched.select("PLAY_SEASON").distinct()).checkpoint()
    # Game ids follow the schedule, so their span lets the scan skip the totals of other seasons.
    span = games.agg(F.min("game_id").alias("low"), F.max("game_id").alias("high")).first()
    stored = store.totals.rows(until=number).where(F.col("GAME_ID").between(span["low"], span["high"]))
    totals = latest_totals(stored.join(games.select(F.col("game_id").alias("GAME_ID")), "GAME_ID", "left_semi"))
    rows = team_game_rows(totals.where("Players_counter IS NOT NULL"), games).join(touched, GROUP_KEYS, "left_semi")
    return game_stats(rows).unionByName(touched, allowMissingColumns=True).withColumn("version", F.lit(number))
