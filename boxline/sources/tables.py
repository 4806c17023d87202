"""Explicit schemas of the five raw inputs.

Reading with a fixed schema keeps types stable whatever a delivery's file
metadata says, lets Spark prune columns and push filters into the parquet
scan, and avoids a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

# The stat columns of a box-score line, as delivered (all text).
BOX_TEXT_COLUMNS = ["min", "fg", "fg3", "ft", "oreb", "dreb", "reb", "ast", "stl", "blk",
                    "tov", "pf", "plus_minus", "pts"]

BOX_SCORES_SCHEMA = T.StructType(
    [T.StructField("game_id", _L), T.StructField("team", _S), T.StructField("name", _S),
     T.StructField("player_id", _L)]
    + [T.StructField(c, _S) for c in BOX_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

GAMES_SCHEMA = T.StructType([
    T.StructField("game_id", _L), T.StructField("play_season", _S),
    T.StructField("game_date", T.DateType()), T.StructField("home_team", _S),
    T.StructField("visit_team", _S), T.StructField("home_team_score", _L),
    T.StructField("visit_team_score", _L), T.StructField("loaded_at", T.TimestampType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("name", _S), T.StructField("division", _S),
    T.StructField("prefix_1", _S), T.StructField("prefix_2", _S),
])

PLAYER_STAT_SCHEMA = T.StructType([
    T.StructField("team", _S), T.StructField("play_season", _S),
    T.StructField("player_id", _L), T.StructField("gp", _L), T.StructField("per", _D),
])

SEASONS_SCHEMA = T.StructType([
    T.StructField("play_season", _S), T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()), T.StructField("games_per_team", _L),
])

SCHEMAS = {
    "box_scores": BOX_SCORES_SCHEMA,
    "games": GAMES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "player_stat": PLAYER_STAT_SCHEMA,
    "seasons": SEASONS_SCHEMA,
}
