"""Turning points of a team's form: the best division of a season's margins into stretches of even level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.names import GROUP_KEYS
from boxline.operators.game_features import game_outcomes

# Costs that differ by less than this share are equal.
TIE = 1e-9
# Share of the undivided cost that rounding may change.
ROUNDING = 1e-13


def stretch_costs(values: np.ndarray) -> np.ndarray:
    """costs[i, j]: squared deviations of values i to j - 1 from their mean; infinite where j <= i."""
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    length = np.arange(n + 1) - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        costs = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / length
    return np.where(length > 0, np.maximum(costs, 0.0), np.inf)


def turning_points(values: np.ndarray) -> list[int]:
    """Where new stretches begin, 0 included, so that deviations plus a price for every cut are least.

    The price grows with the noise, taken from successive differences, and with the logarithm of the length.  Of equal
    divisions the one with fewer cuts counts, then the one with the earlier first cut, and so on.
    """
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    costs = stretch_costs(values)
    best = np.full(n + 1, np.inf)
    best[n] = -price
    for start in range(n - 1, -1, -1):
        best[start] = np.min(costs[start] + price + best)
    limit = best[0] * (1 + TIE) + ROUNDING * (costs[0, n] + 1.0)
    # rest[k][i]: the least cost from value i on with k cuts.
    rest = [costs[:, n]]
    while rest[-1][0] > limit:
        rest.append(np.min(costs + price + rest[-1], axis=1))
    begins, spent = [0], 0.0
    for left in range(len(rest) - 1, 0, -1):
        whole = spent + costs[begins[-1]] + price + rest[left - 1]
        following = int(np.argmax(whole <= max(limit, whole.min())))
        spent += costs[begins[-1], following] + price
        begins.append(following)
    return begins


def season_turning_points(games: DataFrame) -> DataFrame:
    """One row for each stretch of a team's season between lasting shifts in its score margin.

    ``games`` holds the current games.  A team-season, one row for each game, is divided in one task.
    """
    ship_package()

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["game_date", "GAME_ID", "Is_Hosting"], na_position="first")
        margins = rows["game_diff"].to_numpy(float)
        begins = turning_points(margins)
        ends = [*begins[1:], len(rows)]
        dates = rows["game_date"].to_numpy()
        return pd.DataFrame({
            "PLAY_SEASON": rows["PLAY_SEASON"].iloc[0], "TEAM": rows["TEAM"].iloc[0], "stretch": range(1, len(begins) + 1),
            "first_day": dates[begins], "last_day": dates[[e - 1 for e in ends]], "games": [e - b for b, e in zip(begins, ends)],
            "avg_diff": [margins[b:e].mean() for b, e in zip(begins, ends)]})

    rows = game_outcomes(games).where("game_diff IS NOT NULL").join(games.select(F.col("game_id").alias("GAME_ID"), "game_date"), "GAME_ID")
    schema = "PLAY_SEASON string, TEAM string, stretch int, first_day date, last_day date, games bigint, avg_diff double"
    return rows.select(*GROUP_KEYS, "game_date", "GAME_ID", "Is_Hosting", "game_diff").groupBy(*GROUP_KEYS).applyInPandas(divide, schema)
