"""Current-state views of the raw inputs.

Box scores and results arrive as repeated deliveries: a team-game may be
delivered again with corrections, and a game row may be corrected later.
These operators reduce the raw tables to one current version.  Box scores are
read and shuffled once: the deliveries of one team-game, a few dozen lines
each, meet in one task, and every later step by game or team-game reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import strip_space

DELIVERY_KEY = ["game_id", "team"]

GAMES_COLUMNS = ["game_id", "play_season", "game_date", "home_team", "visit_team",
                 "home_team_score", "visit_team_score", "loaded_at"]


def latest_deliveries(box_scores: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each team-game, repeats included.

    A delivery is the set of rows sharing (game_id, team, loaded_at).  Earlier
    deliveries are dropped whole; text is kept exactly as delivered.  Reports that
    repeats don't change read this, so that only their columns are shuffled.
    """
    latest = F.max("loaded_at").over(Window.partitionBy(*DELIVERY_KEY))
    return (box_scores.where(F.col("game_id").isNotNull() & F.col("team").isNotNull())
            .select("*", latest.alias("latest_load"))
            .where(F.col("loaded_at") == F.col("latest_load"))
            .select(*box_scores.columns))


def current_box_scores(box_scores: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each team-game, exact repeats once.

    The lines are sorted once, by all their columns, which serves both steps: repeats
    follow each other, so no table of whole lines is held in memory to find them.
    The operator is idempotent: applied to its own output it returns it unchanged.
    """
    content = DELIVERY_KEY + [c for c in box_scores.columns if c not in (*DELIVERY_KEY, "loaded_at")]
    in_order = (box_scores.where(F.col("game_id").isNotNull() & F.col("team").isNotNull())
                .repartition(*DELIVERY_KEY).sortWithinPartitions(*content, "loaded_at"))
    # Current lines have a load time, so only the first of equal lines has none before it.
    before = F.lag("loaded_at").over(Window.partitionBy(*content).orderBy("loaded_at"))
    return (latest_deliveries(in_order).select("*", before.alias("same_before"))
            .where(F.col("same_before").isNull()).select(*box_scores.columns))


def current_games(games: DataFrame) -> DataFrame:
    """One row per game_id: the row with the latest loaded_at.

    Distinct rows sharing the latest load time are ordered by the larger home
    score, then the larger visit score (NULL lowest), then the remaining
    columns, so the choice is deterministic.  The maximum of a struct is a
    plain aggregate, which Spark combines map-side before the shuffle.
    """
    order = F.struct(
        "loaded_at", "home_team_score", "visit_team_score", "play_season", "game_date",
        "home_team", "visit_team")
    latest = (games.where(F.col("game_id").isNotNull())
              .groupBy("game_id").agg(F.max(order).alias("row")))
    return latest.select("game_id", *[F.col(f"row.{c}").alias(c) for c in GAMES_COLUMNS[1:]])


def team_dimension(teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the team list into (accepted, rejected) by the team code prefix_2.

    A code is accepted when it is not NULL and occurs in exactly one row; all
    rows of a NULL or repeated code are rejected.  Codes compare exactly.
    """
    counts = teams.groupBy("prefix_2").agg(F.count(F.lit(1)).alias("rows"))
    once = counts.where(F.col("prefix_2").isNotNull() & (F.col("rows") == 1)).select("prefix_2")
    accepted = (teams.join(once, "prefix_2", "left_semi")
                .select("prefix_2", "name", "division", "prefix_1"))
    rejected = (teams.join(once, "prefix_2", "left_anti")
                .select("prefix_2", "name", "division", "prefix_1"))
    return accepted, rejected


def normalised_player_stat(player_stat: DataFrame) -> DataFrame:
    """The season player table with team codes trimmed and lower-cased.

    Rows missing team, season or player id are dropped; rows equal in all five
    columns after normalisation appear once.
    """
    return (player_stat
            .withColumn("team", F.lower(strip_space("team")))
            .where(F.col("team").isNotNull() & F.col("play_season").isNotNull()
                   & F.col("player_id").isNotNull())
            .select("team", "play_season", "player_id", "gp", "per")
            .dropDuplicates())


# Reference SQL (DuckDB dialect) for the current-state views, written as
# common table expressions that the other oracle queries build on.
CURRENT_BOX_CTE = """
box_latest AS (
  SELECT game_id, team, max(loaded_at) AS loaded_at FROM box_scores GROUP BY game_id, team
),
current_box AS (
  SELECT DISTINCT b.* FROM box_scores b
  JOIN box_latest l ON b.game_id = l.game_id AND b.team = l.team AND b.loaded_at = l.loaded_at
)"""

CURRENT_GAMES_CTE = """
current_games AS (
  SELECT game_id, play_season, game_date, home_team, visit_team, home_team_score,
         visit_team_score, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id
      ORDER BY loaded_at DESC NULLS LAST, home_team_score DESC NULLS LAST,
               visit_team_score DESC NULLS LAST, play_season DESC NULLS LAST,
               game_date DESC NULLS LAST, home_team DESC NULLS LAST,
               visit_team DESC NULLS LAST) AS rn
    FROM games WHERE game_id IS NOT NULL)
  WHERE rn = 1
)"""

BOX_SCORE_INGEST_SQL = "WITH " + CURRENT_BOX_CTE + "\nSELECT * FROM current_box"

GAMES_INGEST_SQL = "WITH " + CURRENT_GAMES_CTE + "\nSELECT * FROM current_games"

TEAM_DIMENSION_SQL = """
SELECT prefix_2, any_value(name) AS name, any_value(division) AS division,
       any_value(prefix_1) AS prefix_1
FROM teams WHERE prefix_2 IS NOT NULL
GROUP BY prefix_2 HAVING count(*) = 1"""

PLAYER_STAT_INGEST_SQL = """
SELECT DISTINCT lower(regexp_replace(team, '^\\s+|\\s+$', '', 'g')) AS team, play_season,
       player_id, gp, per
FROM player_stat
WHERE team IS NOT NULL AND play_season IS NOT NULL AND player_id IS NOT NULL"""
