"""Players' shooting rates corrected for luck, by a beta-binomial model of all players of a season.

Players' true rates follow one beta distribution with parameters a and b, and shots fall at the player's true rate.  The
likelihood of all shots only depends on how many players made, missed and took more than 0, 1, 2, ... shots.  These counts
are plain aggregates, no longer than the most shots of one player, and the model is fitted from them alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package

# Each rate with the columns of shots made and taken.
SHOOTING = {"shots_perc": ("good_shots", "shots"), "three_shots_perc": ("good_3_points", "three_points_shots"),
            "FT_perc": ("good_FT_points", "FT_shots")}
# Range of log(a + b) that is searched, and the steps of the first search.
SIZES = (-12.0, 25.0)
STEPS = 150
HALVINGS = 80


@dataclass
class Tails:
    """How many players made, missed and took more than 0, 1, 2, ... shots."""

    made: np.ndarray
    missed: np.ndarray
    taken: np.ndarray

    def share(self, size: float) -> float:
        """The best a / (a + b) for a given a + b, by halving the interval in which the likelihood's slope turns."""
        low, high = 0.0, 1.0
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            rising = slope(self.made, middle * size) > slope(self.missed, (1 - middle) * size)
            low, high = (middle, high) if rising else (low, middle)
        return (low + high) / 2

    def growth(self, size: float) -> float:
        """How the likelihood changes with a + b at its best share; positive below a maximum.

        The slopes' common part, (share + (1 - share)) / size for each shot, is taken out, because it cancels.
        """
        share = self.share(size)
        a, b = share * size, (1 - share) * size
        return share * slope(self.made, a) + (1 - share) * slope(self.missed, b) - slope(self.taken, size)

    def height(self, size: float) -> float:
        """The log-likelihood at the best share, less its part that is the same for all sizes."""
        share = self.share(size)
        a, b = share * size, (1 - share) * size
        return float(self.made @ (np.log(share) + np.log1p(places(self.made) / a))
                     + self.missed @ (np.log1p(-share) + np.log1p(places(self.missed) / b)) - self.taken @ np.log1p(places(self.taken) / size))


def places(tail: np.ndarray) -> np.ndarray:
    return np.arange(len(tail), dtype=float)


def slope(tail: np.ndarray, parameter: float) -> float:
    """Derivative of sum(tail[j] * log(parameter + j))."""
    return float(np.sum(tail / np.maximum(parameter + places(tail), 1e-300)))


def beta_prior(tails: Tails) -> tuple[float, float]:
    """a and b of highest likelihood; both infinite if a common rate is as likely as any spread, 0 if only 0 and 1 occur.

    Infinite parameters are given as (share, infinity).
    """
    made, missed = tails.made.sum(), tails.missed.sum()
    common = made / (made + missed), np.inf
    if not made or not missed or len(tails.taken) < 2:
        return common
    if tails.made[0] + tails.missed[0] == tails.taken[0]:  # nobody both made and missed
        return 0.0, 0.0
    sizes = np.exp(np.linspace(*SIZES, STEPS))
    growing = np.array([tails.growth(s) for s in sizes]) > 0
    peaks = np.flatnonzero(growing[:-1] & ~growing[1:])
    found = []
    for peak in peaks:
        low, high = np.log(sizes[peak]), np.log(sizes[peak + 1])
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            low, high = (middle, high) if tails.growth(np.exp(middle)) > 0 else (low, middle)
        found.append((tails.height(np.exp(low)), np.exp(low)))
    everyone = float(made * np.log(common[0]) + missed * np.log1p(-common[0]))
    if not found or max(found)[0] <= everyone:
        return common
    size = max(found)[1]
    share = tails.share(size)
    return share * size, (1 - share) * size


def shooting_skill(clean: DataFrame, games: DataFrame) -> DataFrame:
    """(PLAY_SEASON, ID, rate, made, attempted, raw, skill) for every player with attempts, all teams together."""
    ship_package()
    whole = lambda c: F.col(c) == F.floor(c)
    lines = clean.join(games.select(F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON")), "GAME_ID").select(
        "PLAY_SEASON", "ID", F.inline(F.array(*[
            F.struct(F.lit(rate).alias("rate"), F.col(made).cast("double").alias("made"), F.col(taken).cast("double").alias("attempted"))
            for rate, (made, taken) in SHOOTING.items()])))
    valid = lines.where(whole("made") & whole("attempted") & (F.col("made") >= 0) & (F.col("made") <= F.col("attempted")))
    players = (valid.groupBy("PLAY_SEASON", "ID", "rate").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("made", "attempted")])
               .where("attempted > 0").checkpoint())
    shots = {"made": F.col("made"), "missed": F.col("attempted") - F.col("made"), "taken": F.col("attempted")}
    values = players.select("PLAY_SEASON", "rate", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), number.alias("shots")) for kind, number in shots.items()])))
    counts = values.groupBy("PLAY_SEASON", "rate", "kind", "shots").agg(F.count("*").alias("players"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        tails = {}
        for kind in ("made", "missed", "taken"):
            own = rows[rows["kind"] == kind]
            exactly = np.bincount(own["shots"], own["players"])
            tails[kind] = np.cumsum(exactly[::-1])[::-1][1:]
        a, b = beta_prior(Tails(**tails))
        return pd.DataFrame({"season": rows["PLAY_SEASON"].iloc[:1], "kind": rows["rate"].iloc[:1], "a": a, "b": b})

    priors = counts.groupBy("PLAY_SEASON", "rate").applyInPandas(fit, "season string, kind string, a double, b double")
    joined = players.join(priors, F.col("PLAY_SEASON").eqNullSafe(F.col("season")) & (F.col("rate") == F.col("kind")))
    shrunk = (F.col("made") + F.col("a")) / (F.col("attempted") + F.col("a") + F.col("b"))
    return joined.select("PLAY_SEASON", "ID", "rate", "made", "attempted", (F.col("made") / F.col("attempted")).alias("raw"),
                         F.when(F.col("b") == float("inf"), F.col("a")).otherwise(shrunk).alias("skill"))
