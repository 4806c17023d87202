"""Team-game totals, outcomes, season baselines and the feature table.

Plan shape (the flagship query): the cleaned player rows are aggregated to
one row per team-game first (partial aggregation before the shuffle), so
every later join and aggregation runs at team-game grain, about a tenth of
the player rows.  The season baselines of the feature table are window
sums over each team-season of those rows, so the text is parsed once; the
stand-alone season tables are partially aggregated ``groupBy``s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import ratio, sample_std
from boxline.names import (
    GAME_STATS_COLUMNS, GROUP_KEYS, RATE_NAMES, RATES, SEASON_AVG_NAMES, TOTAL_NAMES, TOTALS,
)

TEAM_GAME_COLUMNS = (["GAME_ID", "TEAM"] + TOTAL_NAMES + RATE_NAMES
                     + ["points_std", "minutes_std", "Players_counter"])


def team_game_totals(clean: DataFrame, *more: Column) -> DataFrame:
    """One row per (GAME_ID, TEAM): totals, shooting rates, spread, player count, and any ``more`` aggregates.

    The player count is the size of the set of distinct names rather than a
    DISTINCT aggregate, which Spark would plan as a second shuffle of the
    player rows keyed by name.  A set holds the distinct names of one
    team-game, so its size is bounded by the roster, and sets are merged
    map-side like the sums.
    """
    totals = clean.groupBy("GAME_ID", "TEAM").agg(
        *[F.sum(F.col(source)).alias(name) for name, source in TOTALS],
        sample_std("PTS").alias("points_std"),
        sample_std("MIN").alias("minutes_std"),
        F.size(F.collect_set("NAME")).cast("bigint").alias("Players_counter"),
        *more,
    )
    return totals.select(
        "GAME_ID", "TEAM", *TOTAL_NAMES,
        *[ratio(made, attempted).alias(rate) for rate, made, attempted in RATES],
        *totals.columns[2 + len(TOTAL_NAMES):])


def game_outcomes(games: DataFrame) -> DataFrame:
    """Two rows per current game, one per side, with hosting and win flags.

    Both sides come from a single scan via ``inline`` of a two-element array.
    """
    home, visit = F.col("home_team_score"), F.col("visit_team_score")
    sides = F.array(
        F.struct(F.col("home_team").alias("TEAM"), F.lit(1).alias("Is_Hosting"),
                 home.alias("own"), visit.alias("other")),
        F.struct(F.col("visit_team").alias("TEAM"), F.lit(0).alias("Is_Hosting"),
                 visit.alias("own"), home.alias("other")),
    )
    return (games.select(F.col("game_id").alias("GAME_ID"),
                         F.col("play_season").alias("PLAY_SEASON"), F.inline(sides))
            .select("GAME_ID", "PLAY_SEASON", "TEAM", "Is_Hosting",
                    F.coalesce((F.col("own") > F.col("other")).cast("int"), F.lit(0)).alias("Is_Winner"),
                    (F.col("own") - F.col("other")).alias("game_diff"),
                    F.col("own").alias("SCORE")))


def team_game_rows(totals: DataFrame, games: DataFrame) -> DataFrame:
    """Team-game totals joined to current games: season, outcome, margin."""
    return with_outcomes(totals, games, TEAM_GAME_COLUMNS[2:])


def with_outcomes(team_games: DataFrame, games: DataFrame, keep: list[str]) -> DataFrame:
    """Rows keyed by (GAME_ID, TEAM) joined to current games; ``keep`` names further columns of either.

    Team-games whose game is missing from the results drop out.  A team that
    matches neither side of its game is treated as the visitor.
    """
    g = games.select(F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON"),
                     "game_date", "home_team", "home_team_score", "visit_team_score")
    joined = team_games.join(g, "GAME_ID", "inner")
    hosting = F.col("TEAM") == F.col("home_team")
    own = F.when(hosting, F.col("home_team_score")).otherwise(F.col("visit_team_score"))
    other = F.when(hosting, F.col("visit_team_score")).otherwise(F.col("home_team_score"))
    return joined.select(
        "PLAY_SEASON", "GAME_ID", "TEAM",
        F.coalesce(hosting, F.lit(False)).cast("int").alias("Is_Hosting"),
        F.coalesce(own > other, F.lit(False)).cast("int").alias("Is_Winner"),
        (own - other).alias("game_diff"),
        *keep)


def season_sums(rows: DataFrame) -> DataFrame:
    """Per (PLAY_SEASON, TEAM): team-game count and season sums of the totals."""
    return rows.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("games_counter"),
        *[F.sum(name).alias(f"{name}__sum") for name in TOTAL_NAMES])


def season_baselines(rows: DataFrame) -> DataFrame:
    """Per team-season: games and per-game averages, plus season shooting rates."""
    sums = season_sums(rows)
    n = F.col("games_counter")
    return sums.select(
        *GROUP_KEYS, "games_counter",
        *[ratio(f"{name}__sum", n).alias(f"{name}_avg") for name in TOTAL_NAMES],
        *[ratio(f"{made}__sum", f"{attempted}__sum").alias(f"{rate}_avg")
          for rate, made, attempted in RATES])


def team_season_stats(rows: DataFrame) -> DataFrame:
    """Per team-season: distinct games and per-game averages of the 16 totals."""
    sums = season_sums(rows)
    n = F.col("games_counter")
    return sums.select(
        *GROUP_KEYS, n.alias("games"),
        *[ratio(f"{name}__sum", n).alias(SEASON_AVG_NAMES[name]) for name in TOTAL_NAMES])


def game_stats(rows: DataFrame) -> DataFrame:
    """The 47-column team-game feature table.

    Each ``x_relative`` divides the game value by the team's season baseline,
    which includes the game itself.

    The baselines are window sums over the team-season rather than a
    separate aggregation joined back: the two branches of such a self-join
    are pruned to different columns, so Spark cannot reuse one for the other
    and would scan and parse the box-score text twice.  The window needs one
    shuffle of team-game rows, and a team-season partition holds at most one
    row per game on the team's schedule.  Rows without a season or team
    have no baseline and are dropped, as an equi-join would drop them.
    """
    season = Window.partitionBy(*GROUP_KEYS)
    keyed = rows.where(F.col("PLAY_SEASON").isNotNull() & F.col("TEAM").isNotNull())
    n = F.count(F.lit(1)).over(season)

    def season_sum(name: str) -> Column:
        return F.sum(name).over(season)

    relative = [ratio(name, ratio(season_sum(name), n)).alias(f"{name}_relative")
                for name in TOTAL_NAMES]
    relative += [ratio(rate, ratio(season_sum(made), season_sum(attempted))).alias(f"{rate}_relative")
                 for rate, made, attempted in RATES]
    return keyed.select(*GAME_STATS_COLUMNS[:28], *relative)


def build_game_stats(current_box: DataFrame, current_games_df: DataFrame) -> DataFrame:
    """Current box rows and current games to the feature table."""
    from boxline.operators.cleaning import clean_box_scores
    totals = team_game_totals(clean_box_scores(current_box))
    return game_stats(team_game_rows(totals, current_games_df))


def _sum_cols_sql(prefix: str = "") -> str:
    return ",\n    ".join(f'sum({prefix}"{src}") AS {name}' for name, src in TOTALS)


def _compose_sql() -> dict[str, str]:
    from boxline.operators.cleaning import CLEAN_BOX_CTE
    from boxline.operators.ingest import CURRENT_BOX_CTE, CURRENT_GAMES_CTE
    rates = ",\n    ".join(
        f"{made} / nullif({attempted}, 0) AS {rate}" for rate, made, attempted in RATES)
    totals_cte = f"""
team_game AS (
  SELECT GAME_ID, TEAM,
    {_sum_cols_sql()},
    coalesce(stddev_samp(PTS), 0) AS points_std,
    coalesce(stddev_samp(MIN), 0) AS minutes_std,
    count(DISTINCT NAME) AS Players_counter
  FROM clean_box GROUP BY GAME_ID, TEAM
),
team_game_totals AS (
  SELECT GAME_ID, TEAM, {", ".join(TOTAL_NAMES)},
    {rates},
    points_std, minutes_std, Players_counter
  FROM team_game
)"""
    rows_cte = f"""
game_rows AS (
  SELECT g.play_season AS PLAY_SEASON, t.GAME_ID, t.TEAM,
    CAST(coalesce(t.TEAM = g.home_team, false) AS INTEGER) AS Is_Hosting,
    CAST(coalesce(CASE WHEN t.TEAM = g.home_team THEN g.home_team_score > g.visit_team_score
                       ELSE g.visit_team_score > g.home_team_score END, false) AS INTEGER) AS Is_Winner,
    CASE WHEN t.TEAM = g.home_team THEN g.home_team_score - g.visit_team_score
         ELSE g.visit_team_score - g.home_team_score END AS game_diff,
    {", ".join("t." + c for c in TEAM_GAME_COLUMNS[2:])}
  FROM team_game_totals t JOIN current_games g ON t.GAME_ID = g.game_id
)"""
    base_cols = ",\n    ".join(
        [f"sum({name}) / nullif(count(*), 0) AS {name}_avg" for name in TOTAL_NAMES]
        + [f"sum({made}) / nullif(sum({attempted}), 0) AS {rate}_avg"
           for rate, made, attempted in RATES])
    base_cte = f"""
season_base AS (
  SELECT PLAY_SEASON, TEAM, CAST(count(*) AS BIGINT) AS games_counter,
    {base_cols}
  FROM game_rows GROUP BY PLAY_SEASON, TEAM
)"""
    head = ("WITH " + CURRENT_BOX_CTE + "," + CURRENT_GAMES_CTE + "," + CLEAN_BOX_CTE + ","
            + totals_cte)
    rel = ",\n  ".join(f"r.{n} / nullif(s.{n}_avg, 0) AS {n}_relative"
                       for n in TOTAL_NAMES + RATE_NAMES)
    game_stats_sql = (head + "," + rows_cte + "," + base_cte + f"""
SELECT {", ".join("r." + c for c in GAME_STATS_COLUMNS[:28])},
  {rel}
FROM game_rows r JOIN season_base s ON r.PLAY_SEASON = s.PLAY_SEASON AND r.TEAM = s.TEAM""")
    team_season_cols = ",\n  ".join(
        f"{name}_avg AS {SEASON_AVG_NAMES[name]}" for name in TOTAL_NAMES)
    return {
        "team_game_totals": head + "\nSELECT * FROM team_game_totals",
        "season_baselines": head + "," + rows_cte + "," + base_cte + "\nSELECT * FROM season_base",
        "team_season_stats": (head + "," + rows_cte + "," + base_cte
                              + f"\nSELECT PLAY_SEASON, TEAM, games_counter AS games,\n  {team_season_cols}\nFROM season_base"),
        "game_stats": game_stats_sql,
        "game_outcomes": "WITH " + CURRENT_GAMES_CTE + """
SELECT game_id AS GAME_ID, play_season AS PLAY_SEASON, home_team AS TEAM, 1 AS Is_Hosting,
  CAST(coalesce(home_team_score > visit_team_score, false) AS INTEGER) AS Is_Winner,
  home_team_score - visit_team_score AS game_diff, home_team_score AS SCORE
FROM current_games
UNION ALL
SELECT game_id, play_season, visit_team, 0,
  CAST(coalesce(visit_team_score > home_team_score, false) AS INTEGER),
  visit_team_score - home_team_score, visit_team_score
FROM current_games""",
        "_game_stats_cte": head + "," + rows_cte + "," + base_cte + f""",
game_stats AS (
SELECT {", ".join("r." + c for c in GAME_STATS_COLUMNS[:28])},
  {rel}
FROM game_rows r JOIN season_base s ON r.PLAY_SEASON = s.PLAY_SEASON AND r.TEAM = s.TEAM
)""",
    }


_SQL = _compose_sql()

# Reference SQL (DuckDB dialect) for the feature queries over the raw tables.
TEAM_GAME_TOTALS_SQL = _SQL["team_game_totals"]
GAME_OUTCOMES_SQL = _SQL["game_outcomes"]
SEASON_BASELINES_SQL = _SQL["season_baselines"]
TEAM_SEASON_STATS_SQL = _SQL["team_season_stats"]
GAME_STATS_SQL = _SQL["game_stats"]
# "WITH ..., game_stats AS (...)" prefix that other oracle queries extend.
GAME_STATS_WITH = _SQL["_game_stats_cte"]
