"""Data-quality checks across box scores, results, team list and player table.

Checks read the current (deduplicated) views where the question is about
current data, and the raw tables where it is about deliveries.  Each is a
handful of partially aggregated ``groupBy`` steps and equi-joins; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import DIGITS_PATTERN
from boxline.names import GROUP_KEYS

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def delivery_log(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Per team-game: deliveries received, first and last load, hours after game day."""
    log = box_scores.groupBy("game_id", "team").agg(
        F.count_distinct("loaded_at").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    days = games.select("game_id", "game_date")
    lag = ((F.unix_micros("first_loaded_at") - F.unix_date("game_date").cast("bigint") * _MICROS_PER_DAY)
           / _MICROS_PER_HOUR)
    return (log.join(days, "game_id", "left")
            .select("game_id", "team", "deliveries", "first_loaded_at", "last_loaded_at",
                    lag.alias("lag_hours")))


def team_code_validation(box_scores: DataFrame, games: DataFrame, player_stat: DataFrame,
                         teams: DataFrame) -> DataFrame:
    """Codes in box scores, games and player_stat that match no team code.

    Occurrences are counted per source and code before the anti-join, so the
    join only sees one row per distinct code.
    """
    codes = (box_scores.select(F.lit("box_scores").alias("source"), F.col("team").alias("code"))
             .unionByName(games.select(F.lit("games").alias("source"),
                                       F.explode(F.array("home_team", "visit_team")).alias("code")))
             .unionByName(player_stat.select(F.lit("player_stat").alias("source"),
                                             F.col("team").alias("code"))))
    counted = codes.groupBy("source", "code").agg(F.count(F.lit(1)).alias("rows"))
    known = teams.select(F.col("prefix_2").alias("code")).where(F.col("code").isNotNull()).distinct()
    return counted.join(known, "code", "left_anti").select("source", "code", "rows")


def player_score_totals(current_box: DataFrame) -> DataFrame:
    """Points per team-game summed from uncleaned lines whose points are plain digits."""
    return (current_box.where(F.col("pts").rlike(DIGITS_PATTERN))
            .groupBy(F.col("game_id").alias("GAME_ID"), F.col("team").alias("TEAM"))
            .agg(F.sum(F.col("pts").try_cast("bigint")).alias("SCORE_FROM_PLAYERS")))


def game_side_scores(games: DataFrame) -> DataFrame:
    """Results stacked to one row per side: (GAME_ID, TEAM, SCORE_FROM_GAMES)."""
    sides = F.array(
        F.struct(F.col("home_team").alias("TEAM"), F.col("home_team_score").alias("SCORE_FROM_GAMES")),
        F.struct(F.col("visit_team").alias("TEAM"), F.col("visit_team_score").alias("SCORE_FROM_GAMES")))
    return games.select(F.col("game_id").alias("GAME_ID"), F.inline(sides))


def score_reconciliation(player_totals: DataFrame, games: DataFrame) -> DataFrame:
    """Team-games whose summed player points differ from the result's score."""
    return (player_totals.join(game_side_scores(games), ["GAME_ID", "TEAM"], "inner")
            .where(F.col("SCORE_FROM_PLAYERS") != F.col("SCORE_FROM_GAMES"))
            .select("GAME_ID", "TEAM", "SCORE_FROM_PLAYERS", "SCORE_FROM_GAMES"))


def season_roster(current_box: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (PLAY_SEASON, TEAM, NAME, ID) seen in current box rows, team totals excluded."""
    g = games.select("game_id", F.col("play_season").alias("PLAY_SEASON"))
    players = current_box.where(F.col("player_id").isNotNull() & (F.col("player_id") != 0))
    return (players.join(g, "game_id", "inner")
            .select("PLAY_SEASON", F.col("team").alias("TEAM"), F.col("name").alias("NAME"),
                    F.col("player_id").alias("ID"))
            .distinct())


def roster_reconciliation(roster: DataFrame, player_stat: DataFrame) -> DataFrame:
    """Full outer match of season rosters against the season player table."""
    ps = player_stat.select(F.col("team").alias("ps_team"), F.col("play_season").alias("ps_season"),
                            F.col("player_id").alias("ps_id"), F.col("gp").alias("GP"),
                            F.col("per").alias("PER"))
    cond = ((roster["TEAM"] == ps["ps_team"]) & (roster["PLAY_SEASON"] == ps["ps_season"])
            & (roster["ID"] == ps["ps_id"]))
    return roster.join(ps, cond, "full").select(
        F.coalesce("TEAM", "ps_team").alias("TEAM"),
        F.coalesce("PLAY_SEASON", "ps_season").alias("PLAY_SEASON"),
        F.coalesce("ID", "ps_id").alias("ID"), "NAME", "GP", "PER")


def roster_coverage(reconciled: DataFrame) -> DataFrame:
    """Row count of the reconciliation and how many rows lack a rating or games played."""
    return reconciled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("PER").isNull()).alias("per_missing"),
        F.count_if(F.col("PER").isNotNull()).alias("per_present"),
        F.count_if(F.col("GP").isNull()).alias("gp_missing"))


def orphan_box_scores(current_box: DataFrame, games: DataFrame) -> DataFrame:
    """Team-games of the current box rows whose game is in no results row."""
    return (current_box.join(games.select("game_id"), "game_id", "left_anti")
            .groupBy("game_id", "team")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("loaded_at")))


def schedule_counts(games: DataFrame) -> DataFrame:
    """Home, away and total games per team and season, in one aggregation."""
    sides = F.array(F.struct(F.col("home_team").alias("TEAM"), F.lit(True).alias("home")),
                    F.struct(F.col("visit_team").alias("TEAM"), F.lit(False).alias("home")))
    counts = (games.select(F.col("play_season").alias("PLAY_SEASON"), F.inline(sides))
              .groupBy("TEAM", "PLAY_SEASON")
              .agg(F.count_if("home").alias("h"), F.count_if(~F.col("home")).alias("v")))
    home = F.when(F.col("h") > 0, F.col("h"))
    visit = F.when(F.col("v") > 0, F.col("v"))
    return counts.select("TEAM", "PLAY_SEASON", home.alias("HOME_GAMES"),
                         visit.alias("VISIT_GAMES"), (home + visit).alias("TOTAL_GAMES"))


def schedule_imbalance(counts: DataFrame) -> DataFrame:
    """Team-seasons whose home and away counts are both known and differ."""
    return counts.where(F.col("HOME_GAMES") != F.col("VISIT_GAMES"))


def schedule_vs_calendar(counts: DataFrame, games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Game counts that differ from plan, and games dated outside their season."""
    plan = seasons.select(F.col("play_season").alias("PLAY_SEASON"), "first_day", "last_day",
                          F.col("games_per_team").alias("expected"), F.lit(True).alias("known"))
    played = F.coalesce(F.col("HOME_GAMES"), F.lit(0)) + F.coalesce(F.col("VISIT_GAMES"), F.lit(0))
    count_rows = (counts.join(plan, "PLAY_SEASON", "left")
                  .where(F.col("known").isNull() | (played != F.col("expected")))
                  .select(F.lit("count").alias("kind"), "TEAM", "PLAY_SEASON",
                          played.cast("bigint").alias("value"), "expected"))
    dated = (games.select("game_id", F.col("home_team").alias("TEAM"),
                          F.col("play_season").alias("PLAY_SEASON"), "game_date")
             .join(plan, "PLAY_SEASON", "left")
             .where(F.col("known").isNull() | F.col("game_date").isNull()
                    | (F.col("game_date") < F.col("first_day"))
                    | (F.col("game_date") > F.col("last_day")))
             .select(F.lit("date").alias("kind"), "TEAM", "PLAY_SEASON",
                     F.col("game_id").alias("value"), F.lit(None).cast("bigint").alias("expected")))
    return count_rows.unionByName(dated)


def expected_games_check(game_stats: DataFrame, seasons: DataFrame) -> DataFrame:
    """Team-seasons of the feature table whose game count differs from plan."""
    plan = seasons.select(F.col("play_season").alias("PLAY_SEASON"),
                          F.col("games_per_team").alias("expected"))
    return (game_stats.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("games"))
            .join(plan, "PLAY_SEASON", "left")
            .where(F.col("expected").isNull() | (F.col("games") != F.col("expected")))
            .select(*GROUP_KEYS, "games", "expected"))


def feature_completeness(table: DataFrame) -> DataFrame:
    """Non-null count and share of every column, from a single aggregation."""
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
    long = counts.select("__rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"))
        for i, c in enumerate(cols)])))
    return long.select("column_name", "non_null",
                       F.try_divide(F.col("non_null").cast("double"), F.col("__rows")).alias("non_null_share"))


def roster_unmatched(reconciled: DataFrame) -> DataFrame:
    """Reconciled roster rows seen on one side only."""
    return reconciled.where(F.col("NAME").isNull() | (F.col("GP").isNull() & F.col("PER").isNull()))


def _compose_sql() -> dict[str, str]:
    from boxline.operators.game_features import GAME_STATS_WITH
    from boxline.operators.ingest import CURRENT_BOX_CTE, CURRENT_GAMES_CTE
    counts = """
schedule_counts AS (
  SELECT TEAM, PLAY_SEASON,
    CAST(nullif(count_if(home), 0) AS BIGINT) AS HOME_GAMES,
    CAST(nullif(count_if(NOT home), 0) AS BIGINT) AS VISIT_GAMES,
    CAST(nullif(count_if(home), 0) + nullif(count_if(NOT home), 0) AS BIGINT) AS TOTAL_GAMES
  FROM (SELECT home_team AS TEAM, play_season AS PLAY_SEASON, true AS home FROM current_games
        UNION ALL SELECT visit_team, play_season, false FROM current_games)
  GROUP BY TEAM, PLAY_SEASON
)"""
    player_totals = """
player_totals AS (
  SELECT game_id AS GAME_ID, team AS TEAM, CAST(sum(CAST(pts AS BIGINT)) AS BIGINT) AS SCORE_FROM_PLAYERS
  FROM current_box WHERE regexp_matches(pts, '^[0-9]+$') GROUP BY game_id, team
)"""
    roster = """
season_roster AS (
  SELECT DISTINCT g.play_season AS PLAY_SEASON, b.team AS TEAM, b.name AS NAME, b.player_id AS ID
  FROM current_box b JOIN current_games g ON b.game_id = g.game_id
  WHERE b.player_id IS NOT NULL AND b.player_id <> 0
),
ps AS (
  SELECT DISTINCT lower(regexp_replace(team, '^\\s+|\\s+$', '', 'g')) AS team, play_season,
    player_id, gp, per
  FROM player_stat
  WHERE team IS NOT NULL AND play_season IS NOT NULL AND player_id IS NOT NULL
),
reconciled AS (
  SELECT coalesce(r.TEAM, p.team) AS TEAM, coalesce(r.PLAY_SEASON, p.play_season) AS PLAY_SEASON,
    coalesce(r.ID, p.player_id) AS ID, r.NAME, p.gp AS GP, p.per AS PER
  FROM season_roster r FULL OUTER JOIN ps p
    ON r.TEAM = p.team AND r.PLAY_SEASON = p.play_season AND r.ID = p.player_id
)"""
    sides = """
sides AS (
  SELECT game_id AS GAME_ID, home_team AS TEAM, home_team_score AS SCORE_FROM_GAMES FROM current_games
  UNION ALL SELECT game_id, visit_team, visit_team_score FROM current_games
)"""
    box_games = "WITH " + CURRENT_BOX_CTE + "," + CURRENT_GAMES_CTE
    return {
        "delivery_log": "WITH " + CURRENT_GAMES_CTE + """
SELECT l.game_id, l.team, l.deliveries, l.first_loaded_at, l.last_loaded_at,
  (epoch_us(l.first_loaded_at) - epoch_us(CAST(g.game_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM (SELECT game_id, team, CAST(count(DISTINCT loaded_at) AS BIGINT) AS deliveries,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM box_scores GROUP BY game_id, team) l
LEFT JOIN current_games g ON l.game_id = g.game_id""",
        "team_code_validation": """
WITH codes AS (
  SELECT 'box_scores' AS source, team AS code FROM box_scores
  UNION ALL SELECT 'games', home_team FROM games
  UNION ALL SELECT 'games', visit_team FROM games
  UNION ALL SELECT 'player_stat', team FROM player_stat
)
SELECT source, code, CAST(count(*) AS BIGINT) AS rows FROM codes
WHERE code IS NULL OR code NOT IN (SELECT prefix_2 FROM teams WHERE prefix_2 IS NOT NULL)
GROUP BY source, code""",
        "player_score_totals": "WITH " + CURRENT_BOX_CTE + "," + player_totals
                               + "\nSELECT * FROM player_totals",
        "score_reconciliation": box_games + "," + player_totals + "," + sides + """
SELECT p.GAME_ID, p.TEAM, p.SCORE_FROM_PLAYERS, s.SCORE_FROM_GAMES
FROM player_totals p JOIN sides s ON p.GAME_ID = s.GAME_ID AND p.TEAM = s.TEAM
WHERE p.SCORE_FROM_PLAYERS <> s.SCORE_FROM_GAMES""",
        "season_roster": box_games + "," + roster + "\nSELECT * FROM season_roster",
        "roster_reconciliation": box_games + "," + roster + "\nSELECT * FROM reconciled",
        "roster_coverage": box_games + "," + roster + """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(PER IS NULL) AS BIGINT) AS per_missing,
  CAST(count_if(PER IS NOT NULL) AS BIGINT) AS per_present,
  CAST(count_if(GP IS NULL) AS BIGINT) AS gp_missing
FROM reconciled""",
        "orphan_box_scores": "WITH " + CURRENT_BOX_CTE + """
SELECT game_id, team, CAST(count(*) AS BIGINT) AS rows, max(loaded_at) AS loaded_at
FROM current_box WHERE game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
GROUP BY game_id, team""",
        "schedule_counts": "WITH " + CURRENT_GAMES_CTE + "," + counts + "\nSELECT * FROM schedule_counts",
        "schedule_imbalance": "WITH " + CURRENT_GAMES_CTE + "," + counts
                              + "\nSELECT * FROM schedule_counts WHERE HOME_GAMES <> VISIT_GAMES",
        "schedule_vs_calendar": "WITH " + CURRENT_GAMES_CTE + "," + counts + """
SELECT 'count' AS kind, c.TEAM, c.PLAY_SEASON,
  CAST(coalesce(c.HOME_GAMES, 0) + coalesce(c.VISIT_GAMES, 0) AS BIGINT) AS value,
  s.games_per_team AS expected
FROM schedule_counts c LEFT JOIN seasons s ON c.PLAY_SEASON = s.play_season
WHERE s.play_season IS NULL OR coalesce(c.HOME_GAMES, 0) + coalesce(c.VISIT_GAMES, 0) <> s.games_per_team
UNION ALL
SELECT 'date', g.home_team, g.play_season, g.game_id, CAST(NULL AS BIGINT)
FROM current_games g LEFT JOIN seasons s ON g.play_season = s.play_season
WHERE s.play_season IS NULL OR g.game_date IS NULL OR g.game_date < s.first_day
   OR g.game_date > s.last_day""",
        "expected_games_check": GAME_STATS_WITH + """
SELECT g.PLAY_SEASON, g.TEAM, g.games, s.games_per_team AS expected
FROM (SELECT PLAY_SEASON, TEAM, CAST(count(*) AS BIGINT) AS games FROM game_stats GROUP BY ALL) g
LEFT JOIN seasons s ON g.PLAY_SEASON = s.play_season
WHERE s.play_season IS NULL OR g.games <> s.games_per_team""",
        "_roster_with": box_games + "," + roster,
        "_counts_with": "WITH " + CURRENT_GAMES_CTE + "," + counts,
    }


_SQL = _compose_sql()

# Reference SQL (DuckDB dialect) for the data-quality checks over the raw inputs.
DELIVERY_LOG_SQL = _SQL["delivery_log"]
TEAM_CODE_VALIDATION_SQL = _SQL["team_code_validation"]
PLAYER_SCORE_TOTALS_SQL = _SQL["player_score_totals"]
SCORE_RECONCILIATION_SQL = _SQL["score_reconciliation"]
SEASON_ROSTER_SQL = _SQL["season_roster"]
ROSTER_RECONCILIATION_SQL = _SQL["roster_reconciliation"]
ROSTER_COVERAGE_SQL = _SQL["roster_coverage"]
ORPHAN_BOX_SCORES_SQL = _SQL["orphan_box_scores"]
SCHEDULE_COUNTS_SQL = _SQL["schedule_counts"]
SCHEDULE_IMBALANCE_SQL = _SQL["schedule_imbalance"]
SCHEDULE_VS_CALENDAR_SQL = _SQL["schedule_vs_calendar"]
EXPECTED_GAMES_CHECK_SQL = _SQL["expected_games_check"]


def _feature_completeness_sql() -> str:
    from boxline.names import GAME_STATS_COLUMNS
    from boxline.operators.game_features import GAME_STATS_WITH
    arms = [f"SELECT '{c}' AS column_name, CAST(count(\"{c}\") AS BIGINT) AS non_null, "
            f"count(\"{c}\") / count(*) AS non_null_share FROM game_stats" for c in GAME_STATS_COLUMNS]
    return GAME_STATS_WITH + "\n" + "\nUNION ALL\n".join(arms)


# Reference SQL (DuckDB dialect) for feature_completeness.
FEATURE_COMPLETENESS_SQL = _feature_completeness_sql()
