"""Season-level tables: player seasons, win rates, venue records, standings.

All aggregations here are plain ``groupBy`` aggregates, which Spark
combines map-side before shuffling.  The only window is the rank within a
season, which runs over the already aggregated team-season rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import ratio, sample_std
from boxline.names import GROUP_KEYS, RANK_FEATURES


def player_season_stats(clean: DataFrame, games: DataFrame) -> DataFrame:
    """Per (PLAY_SEASON, TEAM, NAME): rows listed, mean minutes, points, rebounds, assists."""
    g = games.select(F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON"))
    return (clean.join(g, "GAME_ID", "inner")
            .groupBy("PLAY_SEASON", "TEAM", "NAME")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg("MIN").alias("avg_minutes"),
                 F.avg("PTS").alias("avg_points"), sample_std("PTS").alias("std_points"),
                 F.avg("REB").alias("avg_rebounds"), sample_std("REB").alias("std_reb"),
                 F.avg("AST").alias("avg_assists"), sample_std("AST").alias("std_assists")))


def win_percentage(game_stats: DataFrame) -> DataFrame:
    """Whole-percent win rate per team-season: wins / games rounded half to even."""
    agg = game_stats.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("games"), F.sum("Is_Winner").cast("bigint").alias("wins"))
    return agg.withColumn("win_perc", whole_percent("wins", "games"))


def whole_percent(part, whole) -> "F.Column":
    """100 * part / whole rounded half to even, in exact integer arithmetic.

    Rounding the ratio to two decimals and scaling by 100 is the same as
    rounding the percentage to a whole number; doing it on integers avoids
    binary floating-point halves such as 0.575 being seen as 0.57499...
    """
    scaled = F.col(part) * 100 if isinstance(part, str) else part * 100
    whole = F.col(whole) if isinstance(whole, str) else whole
    q = F.floor(scaled / whole)
    r = scaled - q * whole
    up = (2 * r > whole) | ((2 * r == whole) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("double")


def _sides(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("side", F.when(F.col("Is_Hosting") == 1, "home").otherwise("away"))


def home_away_records(outcomes: DataFrame) -> DataFrame:
    """Per (PLAY_SEASON, TEAM, side): games, wins and mean margin."""
    return (_sides(outcomes).groupBy("PLAY_SEASON", "TEAM", "side")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("Is_Winner").cast("bigint").alias("wins"),
                 F.avg("game_diff").alias("avg_diff")))


def standings_sums(outcomes: DataFrame) -> DataFrame:
    """Additive per team-season counts behind the standings.

    Kept separate so that incremental jobs can maintain them by adding and
    retracting games.
    """
    home = F.col("Is_Hosting") == 1
    diff = F.col("game_diff")
    return outcomes.groupBy(*GROUP_KEYS).agg(
        F.count_if(home).alias("home_games"),
        F.sum(F.when(home, F.col("Is_Winner")).otherwise(0)).cast("bigint").alias("home_wins"),
        F.sum(F.when(home, diff)).alias("home_diff_sum"),
        F.count(F.when(home, diff)).alias("home_diff_n"),
        F.count_if(~home).alias("away_games"),
        F.sum(F.when(~home, F.col("Is_Winner")).otherwise(0)).cast("bigint").alias("away_wins"),
        F.sum(F.when(~home, diff)).alias("away_diff_sum"),
        F.count(F.when(~home, diff)).alias("away_diff_n"),
    )


def standings_from_sums(sums: DataFrame) -> DataFrame:
    """Season standings from the additive counts, ranked within each season."""
    home_avg = ratio(F.col("home_diff_sum").cast("double"), "home_diff_n")
    away_avg = ratio(F.col("away_diff_sum").cast("double"), "away_diff_n")
    table = sums.where((F.col("home_games") + F.col("away_games")) > 0).select(
        *GROUP_KEYS,
        ratio(F.col("home_wins").cast("double"), "home_games").alias("home_success"),
        ratio(F.col("away_wins").cast("double"), "away_games").alias("away_success"),
        ratio((F.col("home_wins") + F.col("away_wins")).cast("double"),
              F.col("home_games") + F.col("away_games")).alias("tot_success"),
        home_avg.alias("home_avg_diff"),
        away_avg.alias("away_avg_diff"),
        ((home_avg + away_avg) / 2).alias("tot_avg_diff"))
    # Teams of a season with the same win rate are ranked together, each rate in a task of its own, and
    # moved down by the number of teams above them.  A schedule allows few different rates.
    rates = table.groupBy(F.col("PLAY_SEASON").alias("season"), F.col("tot_success").alias("rate")).agg(F.count("*").alias("teams"))
    higher = Window.partitionBy("season").orderBy(F.desc("rate")).rowsBetween(Window.unboundedPreceding, -1)
    above = rates.select("season", "rate", F.coalesce(F.sum("teams").over(higher), F.lit(0)).alias("above"))
    alike = Window.partitionBy("PLAY_SEASON", "tot_success").orderBy("TEAM")
    return (table.join(above, F.col("PLAY_SEASON").eqNullSafe(F.col("season")) & (F.col("tot_success") == F.col("rate")))
            .select(*table.columns, (F.col("above") + F.row_number().over(alike)).cast("int").alias("rank")))


def season_standings(outcomes: DataFrame) -> DataFrame:
    """Home, away and overall win rates and margins, and rank within the season."""
    return standings_from_sums(standings_sums(outcomes))


def season_model_table(standings: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Standings joined to team-season averages on both keys."""
    return (standings.select(*GROUP_KEYS, "tot_success", "rank")
            .join(team_seasons.select(*GROUP_KEYS, "games", *RANK_FEATURES), GROUP_KEYS, "inner"))


def extreme_seasons(win_perc: DataFrame, n: int = 20, seasons: list[str] | None = None) -> DataFrame:
    """The n worst and n best team-seasons by win percentage.

    Each cohort is a distributed top-n (``orderBy().limit()`` plans as a
    per-partition top-n merged once), so only 2n rows are ever ranked.
    """
    rows = win_perc
    if seasons is not None:
        rows = rows.where(F.col("PLAY_SEASON").isin(seasons))
    rows = rows.select("PLAY_SEASON", "TEAM", "win_perc")
    asc = [F.asc_nulls_first("win_perc"), F.asc("PLAY_SEASON"), F.asc("TEAM")]
    desc = [F.desc_nulls_last("win_perc"), F.desc("PLAY_SEASON"), F.desc("TEAM")]
    worst = rows.orderBy(*asc).limit(n).withColumn("cohort", F.lit("worst"))
    best = rows.orderBy(*desc).limit(n).withColumn("cohort", F.lit("best"))
    w_worst = Window.partitionBy("cohort").orderBy(*asc)
    w_best = Window.partitionBy("cohort").orderBy(*desc)
    worst = worst.withColumn("position", F.row_number().over(w_worst))
    best = best.withColumn("position", F.row_number().over(w_best))
    return worst.unionByName(best).select("cohort", "position", "PLAY_SEASON", "TEAM", "win_perc")


def _compose_sql() -> dict[str, str]:
    from boxline.operators.cleaning import CLEAN_BOX_CTE
    from boxline.operators.game_features import GAME_STATS_WITH, TEAM_SEASON_STATS_SQL
    from boxline.operators.ingest import CURRENT_BOX_CTE, CURRENT_GAMES_CTE
    outcomes = """
outcomes AS (
  SELECT game_id AS GAME_ID, play_season AS PLAY_SEASON, home_team AS TEAM, 1 AS Is_Hosting,
    CAST(coalesce(home_team_score > visit_team_score, false) AS INTEGER) AS Is_Winner,
    home_team_score - visit_team_score AS game_diff
  FROM current_games
  UNION ALL
  SELECT game_id, play_season, visit_team, 0,
    CAST(coalesce(visit_team_score > home_team_score, false) AS INTEGER),
    visit_team_score - home_team_score
  FROM current_games
)"""
    standings = """
standings_base AS (
  SELECT PLAY_SEASON, TEAM,
    sum(CASE WHEN Is_Hosting = 1 THEN Is_Winner END) / nullif(count_if(Is_Hosting = 1), 0) AS home_success,
    sum(CASE WHEN Is_Hosting = 0 THEN Is_Winner END) / nullif(count_if(Is_Hosting = 0), 0) AS away_success,
    sum(Is_Winner) / count(*) AS tot_success,
    avg(CASE WHEN Is_Hosting = 1 THEN game_diff END) AS home_avg_diff,
    avg(CASE WHEN Is_Hosting = 0 THEN game_diff END) AS away_avg_diff
  FROM outcomes GROUP BY PLAY_SEASON, TEAM
),
standings AS (
  SELECT PLAY_SEASON, TEAM, home_success, away_success, tot_success, home_avg_diff,
    away_avg_diff, (home_avg_diff + away_avg_diff) / 2 AS tot_avg_diff,
    CAST(row_number() OVER (PARTITION BY PLAY_SEASON ORDER BY tot_success DESC NULLS LAST, TEAM) AS INTEGER) AS rank
  FROM standings_base
)"""
    win = """,
win_percentage AS (
  SELECT PLAY_SEASON, TEAM, CAST(g AS BIGINT) AS games, CAST(w AS BIGINT) AS wins,
    CAST(q + CASE WHEN 2 * r > g OR (2 * r = g AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) AS win_perc
  FROM (SELECT PLAY_SEASON, TEAM, count(*) AS g, sum(Is_Winner) AS w,
          (100 * sum(Is_Winner)) // count(*) AS q, (100 * sum(Is_Winner)) % count(*) AS r
        FROM game_stats GROUP BY PLAY_SEASON, TEAM)
)"""
    seasons_in = ", ".join(f"'{s}'" for s in ("2011/2012", "2012/2013", "2013/2014", "2014/2015", "2015/2016"))
    team_season_body = TEAM_SEASON_STATS_SQL.split("\nSELECT PLAY_SEASON, TEAM, games_counter AS games,")
    return {
        "player_season_stats": "WITH " + CURRENT_BOX_CTE + "," + CURRENT_GAMES_CTE + "," + CLEAN_BOX_CTE + """
SELECT g.play_season AS PLAY_SEASON, c.TEAM, c.NAME, CAST(count(*) AS BIGINT) AS games,
  avg(c.MIN) AS avg_minutes, avg(c.PTS) AS avg_points, coalesce(stddev_samp(c.PTS), 0) AS std_points,
  avg(c.REB) AS avg_rebounds, coalesce(stddev_samp(c.REB), 0) AS std_reb,
  avg(c.AST) AS avg_assists, coalesce(stddev_samp(c.AST), 0) AS std_assists
FROM clean_box c JOIN current_games g ON c.GAME_ID = g.game_id
GROUP BY g.play_season, c.TEAM, c.NAME""",
        "win_percentage": GAME_STATS_WITH + win + "\nSELECT * FROM win_percentage",
        "home_away_records": "WITH " + CURRENT_GAMES_CTE + "," + outcomes + """
SELECT PLAY_SEASON, TEAM, CASE WHEN Is_Hosting = 1 THEN 'home' ELSE 'away' END AS side,
  CAST(count(*) AS BIGINT) AS games, CAST(sum(Is_Winner) AS BIGINT) AS wins, avg(game_diff) AS avg_diff
FROM outcomes GROUP BY ALL""",
        "season_standings": "WITH " + CURRENT_GAMES_CTE + "," + outcomes + "," + standings
                            + "\nSELECT * FROM standings",
        "season_model_table": team_season_body[0] + "," + outcomes + "," + standings + """,
team_seasons AS (
  SELECT PLAY_SEASON, TEAM, games_counter AS games,""" + team_season_body[1] + """
)
SELECT s.PLAY_SEASON, s.TEAM, s.tot_success, s.rank, t.* EXCLUDE (PLAY_SEASON, TEAM)
FROM standings s JOIN team_seasons t ON s.PLAY_SEASON = t.PLAY_SEASON AND s.TEAM = t.TEAM""",
        "extreme_seasons": GAME_STATS_WITH + win + f""",
ranked AS (
  SELECT PLAY_SEASON, TEAM, win_perc,
    row_number() OVER (ORDER BY win_perc, PLAY_SEASON, TEAM) AS up,
    row_number() OVER (ORDER BY win_perc DESC, PLAY_SEASON DESC, TEAM DESC) AS down
  FROM win_percentage WHERE PLAY_SEASON IN ({seasons_in})
)
SELECT 'worst' AS cohort, CAST(up AS INTEGER) AS position, PLAY_SEASON, TEAM, win_perc FROM ranked WHERE up <= 20
UNION ALL
SELECT 'best', CAST(down AS INTEGER), PLAY_SEASON, TEAM, win_perc FROM ranked WHERE down <= 20""",
        "_standings_with": "WITH " + CURRENT_GAMES_CTE + "," + outcomes + "," + standings,
        "_win_with": GAME_STATS_WITH + win,
    }


_SQL = _compose_sql()

# Reference SQL (DuckDB dialect) for the season tables over the raw inputs.
PLAYER_SEASON_STATS_SQL = _SQL["player_season_stats"]
WIN_PERCENTAGE_SQL = _SQL["win_percentage"]
HOME_AWAY_RECORDS_SQL = _SQL["home_away_records"]
SEASON_STANDINGS_SQL = _SQL["season_standings"]
SEASON_MODEL_TABLE_SQL = _SQL["season_model_table"]
EXTREME_SEASONS_SQL = _SQL["extreme_seasons"]
# "WITH ..., game_stats AS (...), win_percentage AS (...)" prefix.
WIN_PERCENTAGE_WITH = _SQL["_win_with"]
