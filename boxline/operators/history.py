"""What was known when: standings as of every day, and the teams that players belonged to.

A row of ``games`` holds from the day it was loaded until the day a later one replaces it.  Standings are sums
over games, so each such day adds the new row to its teams' sums and takes the old one away; running totals then
give every day's standings without working out any of them anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import strip_space
from boxline.operators.game_features import game_outcomes
from boxline.operators.ingest import CURRENT_BOX_CTE, CURRENT_GAMES_CTE, current_games
from boxline.operators.seasons import standings_from_sums, standings_sums


def standings_as_of(games: DataFrame) -> DataFrame:
    """``season_standings`` as known at the end of every day on which rows of the season were loaded.

    ``games`` holds every load.  Rows loaded later never change an earlier day.
    """
    loaded = games.where("game_id IS NOT NULL AND loaded_at IS NOT NULL").withColumn("since", F.to_date("loaded_at"))
    # The last row of each game and day, by the rule for current games.
    daily = current_games(loaded.withColumn("game_id", F.struct("game_id", "since")))
    until = F.lead("game_id.since").over(Window.partitionBy("game_id.game_id").orderBy("game_id.since"))
    spans = daily.withColumn("game_id", F.struct(F.col("game_id.since").alias("since"), until.alias("until")))
    change = F.inline(F.array(F.struct(F.col("GAME_ID.since").alias("day"), F.lit(1).alias("sign")),
                              F.struct(F.col("GAME_ID.until").alias("day"), F.lit(-1).alias("sign"))))
    changes = game_outcomes(spans).select("*", change).where("day IS NOT NULL")
    sums = standings_sums(changes.withColumn("PLAY_SEASON", F.struct("PLAY_SEASON", "day", "sign")))
    counted = [c for c in sums.columns if c not in ("PLAY_SEASON", "TEAM")]
    signed = sums.select("PLAY_SEASON.PLAY_SEASON", "TEAM", "PLAY_SEASON.day", F.lit(False).alias("asked"),
                         *[(F.coalesce(F.col(c), F.lit(0)) * F.col("PLAY_SEASON.sign")).alias(c) for c in counted])

    days = loaded.select(F.col("play_season").alias("season"), F.col("since").alias("day")).distinct()
    teams = signed.select("PLAY_SEASON", "TEAM").distinct()
    asked = teams.join(days, F.col("PLAY_SEASON").eqNullSafe(F.col("season"))).select(
        "PLAY_SEASON", "TEAM", "day", F.lit(True).alias("asked"), *[F.lit(0).cast("bigint").alias(c) for c in counted])
    so_far = Window.partitionBy("PLAY_SEASON", "TEAM").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = signed.union(asked).select("PLAY_SEASON", "TEAM", "day", "asked", *[F.sum(c).over(so_far).alias(c) for c in counted]).where("asked")
    # A season on a day is ranked like a season.
    ranked = standings_from_sums(totals.select(F.struct("PLAY_SEASON", "day").alias("PLAY_SEASON"), "TEAM", *counted))
    return ranked.select("PLAY_SEASON.PLAY_SEASON", F.col("PLAY_SEASON.day").alias("as_of"), *ranked.columns[1:])


def player_team_history(current_box: DataFrame, games: DataFrame) -> DataFrame:
    """Each player's spells with a team: runs of successive games, listed without playing included.

    A player who comes back starts a new spell; one may span seasons.  The name is that of the spell's last game.
    """
    listed = (current_box.where("player_id <> 0").groupBy("game_id", F.col("team").alias("TEAM"), F.col("player_id").alias("ID"))
              .agg(F.min(strip_space("name")).alias("NAME")).join(games.select("game_id", "game_date"), "game_id"))
    in_order = Window.partitionBy("ID").orderBy("game_date", "game_id", "TEAM")
    moved = F.coalesce(F.lag("TEAM").over(in_order) != F.col("TEAM"), F.lit(True))
    moves = F.coalesce(F.lead("TEAM").over(in_order) != F.col("TEAM"), F.lit(True))
    first_dated = F.col("game_date").isNotNull() & F.lag("game_date").over(in_order).isNull()
    marked = listed.select("*", moved.cast("int").alias("moved"), (moved | moves | first_dated).alias("bounds"),
                           F.row_number().over(in_order).alias("number"))
    # The games at the ends of a spell tell all about it, so only they are grouped.
    spells = marked.withColumn("spell", F.sum("moved").over(in_order).cast("int")).where("bounds")
    return (spells.groupBy("ID", "spell", "TEAM")
            .agg(F.max_by("NAME", F.struct("game_date", "game_id")).alias("NAME"), F.min("game_date").alias("first_day"),
                 F.max("game_date").alias("last_day"), (F.max("number") - F.min("number") + 1).cast("bigint").alias("games")))


# Reference SQL (DuckDB dialect) over the raw inputs.  The standings are worked out anew for every day.
STANDINGS_AS_OF_SQL = """
WITH days AS (SELECT DISTINCT play_season AS day_season, CAST(loaded_at AS DATE) AS as_of FROM games WHERE game_id IS NOT NULL),
known AS (
  SELECT d.*, g.*, row_number() OVER (
      PARTITION BY day_season, as_of, game_id
      ORDER BY loaded_at DESC, home_team_score DESC NULLS LAST, visit_team_score DESC NULLS LAST, play_season DESC NULLS LAST,
               game_date DESC NULLS LAST, home_team DESC NULLS LAST, visit_team DESC NULLS LAST) AS latest
  FROM days d JOIN games g ON CAST(g.loaded_at AS DATE) <= d.as_of
  WHERE game_id IS NOT NULL
),
sides AS (
  SELECT play_season, as_of, home_team AS team, 1 AS home, home_team_score - visit_team_score AS diff FROM known
  WHERE latest = 1 AND play_season IS NOT DISTINCT FROM day_season
  UNION ALL
  SELECT play_season, as_of, visit_team, 0, visit_team_score - home_team_score FROM known
  WHERE latest = 1 AND play_season IS NOT DISTINCT FROM day_season
),
rates AS (
  SELECT play_season AS PLAY_SEASON, as_of, team AS TEAM,
    count(*) FILTER (home = 1 AND diff > 0) / nullif(count(*) FILTER (home = 1), 0) AS home_success,
    count(*) FILTER (home = 0 AND diff > 0) / nullif(count(*) FILTER (home = 0), 0) AS away_success,
    count(*) FILTER (diff > 0) / count(*) AS tot_success,
    avg(diff) FILTER (home = 1) AS home_avg_diff, avg(diff) FILTER (home = 0) AS away_avg_diff
  FROM sides GROUP BY ALL
)
SELECT *, (home_avg_diff + away_avg_diff) / 2 AS tot_avg_diff,
  CAST(row_number() OVER (PARTITION BY PLAY_SEASON, as_of ORDER BY tot_success DESC, TEAM) AS INTEGER) AS rank
FROM rates"""

PLAYER_TEAM_HISTORY_SQL = "WITH " + CURRENT_BOX_CTE + "," + CURRENT_GAMES_CTE + r""",
listed AS (
  SELECT b.player_id AS ID, game_id, b.team AS TEAM, g.game_date, min(regexp_replace(b.name, '^\s+|\s+$', '', 'g')) AS NAME
  FROM current_box b JOIN current_games g USING (game_id) WHERE b.player_id <> 0 GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY game_date, game_id, TEAM)
          - row_number() OVER (PARTITION BY ID, TEAM ORDER BY game_date, game_id) AS run
  FROM listed
),
spells AS (
  SELECT ID, TEAM, min((game_date, game_id, TEAM)) AS first_game, arg_max(NAME, (game_date, game_id)) AS NAME,
    min(game_date) AS first_day, max(game_date) AS last_day, count(*) AS games
  FROM numbered GROUP BY ID, TEAM, run
)
SELECT ID, CAST(row_number() OVER (PARTITION BY ID ORDER BY first_game) AS INTEGER) AS spell, TEAM, NAME, first_day, last_day, games
FROM spells"""
