"""Team strength corrected for opponents and home games, by least squares.

The model of a game's margin is home_edge + strength(home) - strength(visitor),
with one home edge for each season.  Teams are rated within pools of teams that
the season's games link.  Because the strengths are linear in the home edge, every
pool is solved on its own for two right-hand sides, and the season's home edge then
follows from sums over its pools.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import ratio
from boxline.functions.shipping import ship_package

# Share of the games' weight below which the home edge counts as undetermined.
UNDETERMINED = 1e-9


def pairings(games: DataFrame) -> DataFrame:
    """Games and summed margin of each home team against each visitor of a season."""
    margin = F.col("home_team_score") - F.col("visit_team_score")
    return (games.where(margin.isNotNull() & (F.col("home_team") != F.col("visit_team")) & F.col("play_season").isNotNull())
            .groupBy(F.col("play_season").alias("PLAY_SEASON"), F.col("home_team").alias("home"), F.col("visit_team").alias("visit"))
            .agg(F.count("*").alias("games"), F.sum(margin).alias("margin")))


def team_pools(pairs: DataFrame) -> DataFrame:
    """(PLAY_SEASON, TEAM, pool): the first team, by code, that games link a team to.

    Every round each team takes the first pool among its opponents' and then
    that pool's own pool, until no team changes.  Leagues, in which most teams
    meet, take two or three rounds; chains take a logarithmic number.
    """
    season = F.col("PLAY_SEASON")
    links = pairs.select(season, F.col("home").alias("TEAM"), F.col("visit").alias("other"))
    links = links.union(links.select(season, "other", "TEAM")).distinct().checkpoint()
    pools = links.groupBy("PLAY_SEASON", "TEAM").agg(F.least("TEAM", F.min("other")).alias("pool")).checkpoint()
    changed = True
    while changed:
        others = pools.select("PLAY_SEASON", F.col("TEAM").alias("other"), F.col("pool").alias("other_pool"))
        nearest = links.join(others, ["PLAY_SEASON", "other"]).groupBy("PLAY_SEASON", "TEAM").agg(F.min("other_pool").alias("nearest"))
        moved = pools.join(nearest, ["PLAY_SEASON", "TEAM"]).select("PLAY_SEASON", "TEAM", F.col("pool").alias("old"), F.least("pool", "nearest").alias("other"))
        moved = moved.join(others, ["PLAY_SEASON", "other"]).select("PLAY_SEASON", "TEAM", "old", F.least("other", "other_pool").alias("pool")).checkpoint()
        changed = not moved.where("old <> pool").isEmpty()
        pools = moved.drop("old")
    return pools


def solve_pool(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths without a home edge, their change by one point of it, and the pool's part in the home edge."""
    teams, place = np.unique(np.concatenate([pairs["home"], pairs["visit"]]).astype(object), return_inverse=True)
    home, visit = np.split(place, 2)
    n, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy(float)
    size = len(teams)
    weights, sums = np.zeros((size, size)), np.zeros((size, 3))
    np.add.at(weights, (home, visit), n)
    weights += weights.T
    np.add.at(sums, home, np.column_stack([margin, n, n]))
    np.add.at(sums, visit, np.column_stack([-margin, -n, n]))
    # The constant makes the strengths average 0 and the matrix regular.
    strength, change = np.linalg.solve(np.diag(weights.sum(axis=1)) - weights + 1.0, sums[:, :2]).T
    free = 1.0 - (change[home] - change[visit])
    return pd.DataFrame({
        "PLAY_SEASON": pairs["PLAY_SEASON"].iloc[0], "TEAM": teams, "pool": pairs["pool"].iloc[0], "games": sums[:, 2].astype(int),
        "diff": sums[:, 0], "strength": strength, "change": change,
        # The first row carries the pool's sums.
        "edge_sum": np.where(np.arange(size) == 0, free @ (margin - n * (strength[home] - strength[visit])), 0.0),
        "edge_weight": np.where(np.arange(size) == 0, n @ free**2, 0.0)})


def opponent_adjusted_strength(games: DataFrame) -> DataFrame:
    """Rating of every team-season by margin, given its opponents and its home games.

    A pool is solved in one task from one row for each pair of its teams; its size is
    that of a league, whatever the number of games.
    """
    ship_package()
    pairs = pairings(games).checkpoint()
    pooled = pairs.join(team_pools(pairs).withColumnRenamed("TEAM", "home"), ["PLAY_SEASON", "home"])
    schema = ("PLAY_SEASON string, TEAM string, pool string, games bigint, diff double, strength double, change double, "
              "edge_sum double, edge_weight double")
    solved = pooled.groupBy("PLAY_SEASON", "pool").applyInPandas(solve_pool, schema).checkpoint()
    determined = F.sum("edge_weight") > UNDETERMINED * F.sum("games")
    edges = solved.groupBy("PLAY_SEASON").agg(F.when(determined, F.sum("edge_sum") / F.sum("edge_weight")).otherwise(0.0).alias("home_edge"))
    return solved.join(edges, "PLAY_SEASON").select(
        "PLAY_SEASON", "TEAM", "pool", "games", ratio("diff", "games").alias("avg_diff"),
        (F.col("strength") - F.col("home_edge") * F.col("change")).alias("strength"), "home_edge")
