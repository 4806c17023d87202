"""Season outlook: expected final wins and title chances of every team, half way through a season.

Teams are rated by the games played so far, and every game still to come is won by chance according to the two
ratings.  Expected wins are exact sums of those chances.  Which team wins most depends on all games of a division
together, so title chances come from drawing the rest of the season many times, one division in one task; a division
holds its teams' games of a season, however many seasons and divisions there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.distributions import normal_two_sided_p
from boxline.functions.shipping import ship_package
from boxline.operators.strength import opponent_adjusted_strength

# With this many drawn seasons a chance is off by more than 0.02 once in some ten thousand times.
DRAWS = 10_000
DRAWS_AT_ONCE = 1_000
# Points below which an expected margin or the noise counts as zero.
NO_POINTS = 1e-9


def home_chances(expected: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Chance that the expected margin plus normal noise exceeds 0; without noise, whether the margin does."""
    noisy = noise > NO_POINTS
    z = expected / np.where(noisy, noise, 1.0)
    half = normal_two_sided_p(z) / 2.0
    return np.where(noisy, np.where(z > 0, 1.0 - half, half), expected > NO_POINTS)


def title_chances(wins: np.ndarray, game: np.ndarray, team: np.ndarray, at_home: np.ndarray, chance: np.ndarray,
                  rng: np.random.Generator, draws: int = DRAWS) -> np.ndarray:
    """Share of drawn seasons in which each team has most wins, ties shared equally.

    One entry of ``game``, ``team``, ``at_home`` and ``chance`` (the home side's) for each side of a game to come; both
    sides of a game share its draw.
    """
    sides = np.zeros((len(game), len(wins)))
    sides[np.arange(len(game)), team] = 1.0
    titles = np.zeros(len(wins))
    for start in range(0, draws, DRAWS_AT_ONCE):
        size = min(DRAWS_AT_ONCE, draws - start)
        home_wins = rng.random((size, game.max(initial=-1) + 1))[:, game] < chance
        final = np.rint(wins + (home_wins == at_home) @ sides)
        first = final == final.max(axis=1, keepdims=True)
        titles += (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
    return titles / draws


def rated_games(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Games with half_day, whether they count as played, the home side's expected margin and the season's noise.

    Strength, home edge and noise are 0 where the games played so far don't tell them.
    """
    half = F.expr("date_add(first_day, CAST(floor(datediff(last_day, first_day) / 2) AS int))")
    margin = F.col("home_team_score") - F.col("visit_team_score")
    known = (games.where(F.col("home_team") != F.col("visit_team")).join(seasons.select("play_season", half.alias("half_day")), "play_season")
             .withColumn("margin", margin)
             .withColumn("played", F.coalesce((F.col("game_date") < F.col("half_day")) & margin.isNotNull(), F.lit(False))).checkpoint())
    rated = opponent_adjusted_strength(known.where("played"))
    edges = rated.groupBy(F.col("PLAY_SEASON").alias("play_season")).agg(F.max("home_edge").alias("home_edge"))
    for side in ("home", "visit"):
        known = known.join(rated.select(F.col("PLAY_SEASON").alias("play_season"), F.col("TEAM").alias(f"{side}_team"),
                                        F.col("strength").alias(f"{side}_strength")), ["play_season", f"{side}_team"], "left")
    known = known.join(edges, "play_season", "left").na.fill(0.0, ["home_edge", "home_strength", "visit_strength"])
    known = known.withColumn("expected", F.col("home_edge") + F.col("home_strength") - F.col("visit_strength")).checkpoint()
    noise = known.where("played").groupBy("play_season").agg(F.sqrt(F.avg((F.col("margin") - F.col("expected")) ** 2)).alias("noise"))
    return known.join(noise, "play_season", "left").na.fill(0.0, ["noise"])


def season_outlook(games: DataFrame, teams: DataFrame, seasons: DataFrame, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """One row for each team of a division with games in a season of the calendar.

    ``games`` holds the current games and ``teams`` the team dimension.  The same seed gives the same rows.
    """
    ship_package()

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        season, division = rows["PLAY_SEASON"].iloc[0], rows["division"].iloc[0]
        names, team = np.unique(rows["TEAM"].to_numpy(object), return_inverse=True)
        count = lambda which, weights=None: np.bincount(team[which], weights, len(names))
        wins, ahead = count(rows["won"].to_numpy(bool)), ~rows["played"].to_numpy(bool)
        _, game = np.unique(rows["GAME_ID"].to_numpy()[ahead], return_inverse=True)
        at_home = rows["at_home"].to_numpy(bool)[ahead]
        chance = home_chances(rows["expected"].to_numpy(float), rows["noise"].to_numpy(float))[ahead]
        rng = np.random.default_rng([seed, zlib.crc32(f"{season}|{division}".encode())])
        return pd.DataFrame({
            "PLAY_SEASON": season, "TEAM": names, "division": division, "half_day": rows["half_day"].iloc[0],
            "wins": wins, "to_come": count(ahead), "expected_wins": wins + count(ahead, np.where(at_home, chance, 1.0 - chance)),
            "title_chance": title_chances(wins, game, team[ahead], at_home, chance, rng, draws)})

    sides = F.array(*[F.struct(F.col(f"{side}_team").alias("TEAM"), F.lit(side == "home").alias("at_home"),
                               (F.col("played") & (F.col("margin") * sign > 0)).alias("won")) for side, sign in (("home", 1), ("visit", -1))])
    rows = rated_games(games, seasons).select(F.col("play_season").alias("PLAY_SEASON"), F.col("game_id").alias("GAME_ID"), "half_day", "played",
                                              "expected", "noise", F.inline(sides)).withColumn("won", F.coalesce("won", F.lit(False)))
    divisions = teams.where("division IS NOT NULL").select(F.col("prefix_2").alias("TEAM"), "division")
    schema = ("PLAY_SEASON string, TEAM string, division string, half_day date, wins bigint, to_come bigint, "
              "expected_wins double, title_chance double")
    return rows.join(divisions, "TEAM").groupBy("PLAY_SEASON", "division").applyInPandas(forecast, schema)
