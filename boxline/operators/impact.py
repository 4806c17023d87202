"""Players' part in the score margin, given who else played, by ridge regression.

A game's margin is modelled as a home edge plus the impact of every player for the share of the game they played,
visitors counting negative.  Teams that games or shared players link form a pool, and pools only share the season's home
edge.  Because impacts are linear in it, each pool is solved on its own for two right-hand sides, and the home edge then
follows from sums over the pools.  The solution is found by conjugate gradients on the rows of who played when, so memory
grows with those rows and not with the square of the players.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.operators.strength import team_pools

PENALTY = 16.0
FULL_GAME = 48.0
PRECISION = 1e-13


def appearances(clean: DataFrame, games: DataFrame) -> DataFrame:
    """(PLAY_SEASON, GAME_ID, TEAM, ID, MIN, side, margin) of both teams' players, side 1 at home and -1 away.

    Only games with both scores, two different teams and players of both.
    """
    margin = F.col("home_team_score") - F.col("visit_team_score")
    decided = games.where(margin.isNotNull() & (F.col("home_team") != F.col("visit_team")) & F.col("play_season").isNotNull()).select(
        F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON"), "home_team", "visit_team", margin.alias("margin"))
    side = F.when(F.col("TEAM") == F.col("home_team"), 1).when(F.col("TEAM") == F.col("visit_team"), -1)
    rows = clean.select("GAME_ID", "TEAM", "ID", "MIN").join(decided, "GAME_ID").withColumn("side", side).where("side IS NOT NULL")
    game = Window.partitionBy("GAME_ID")
    both = rows.withColumn("sides", F.max("side").over(game) - F.min("side").over(game)).where("sides = 2")
    return both.select("PLAY_SEASON", "GAME_ID", "TEAM", "home_team", "ID", "MIN", "side", "margin")


def conjugate_gradients(times: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """x with ``times(x)`` = ``wanted`` for a symmetric positive matrix that is only known by its products."""
    x, rest = np.zeros(len(wanted)), wanted.copy()
    direction, size = rest.copy(), rest @ rest
    goal = PRECISION ** 2 * size
    for _ in range(10 * len(wanted) + 10):
        if size <= goal:
            break
        product = times(direction)
        step = size / (direction @ product)
        x += step * direction
        rest -= step * product
        before, size = size, rest @ rest
        direction = rest + size / before * direction
    return x


def solve_players(rows: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Impacts without a home edge, their change by one point of it, and the pool's part in the home edge."""
    players, player = np.unique(rows["ID"].to_numpy(), return_inverse=True)
    _, first, game = np.unique(rows["GAME_ID"].to_numpy(), return_index=True, return_inverse=True)
    minutes, margin = rows["MIN"].to_numpy(float), rows["margin"].to_numpy(float)[first]
    weight = minutes / FULL_GAME * rows["side"].to_numpy(float)
    by_game = lambda impact: np.bincount(game, weight * impact[player], len(first))
    by_player = lambda margins: np.bincount(player, weight * margins[game], len(players))
    times = lambda impact: by_player(by_game(impact)) + penalty * impact
    impact = conjugate_gradients(times, by_player(margin))
    change = conjugate_gradients(times, by_player(np.ones(len(first))))
    leading = np.arange(len(players)) == 0  # the first row carries the pool's sums
    return pd.DataFrame({
        "PLAY_SEASON": rows["PLAY_SEASON"].iloc[0], "ID": players,
        "games": np.bincount(np.unique(np.stack([player, game]), axis=1)[0], minlength=len(players)),
        "minutes": np.bincount(player, minutes, len(players)), "impact": impact, "change": change,
        "edge_sum": np.where(leading, (margin - by_game(impact)).sum(), 0.0),
        "edge_weight": np.where(leading, (1.0 - by_game(change)).sum(), 0.0)})


def player_impact(clean: DataFrame, games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Points per 48 minutes that each player adds to the margin of a season's games, and the season's home edge.

    The squared error over all games plus ``penalty`` times the squared impacts is least.  A pool is solved in one task from
    its players' games; leagues that share no players stay apart.
    """
    ship_package()
    rows = appearances(clean, games).checkpoint()
    # Teams that a player links count like teams that met.
    season = Window.partitionBy("PLAY_SEASON", "ID")
    shared = rows.select("PLAY_SEASON", F.col("TEAM").alias("home"), F.min("TEAM").over(season).alias("visit")).distinct().where("home <> visit")
    met = rows.where("side = -1").select("PLAY_SEASON", F.col("home_team").alias("home"), F.col("TEAM").alias("visit")).distinct()
    pooled = rows.join(team_pools(met.union(shared)), ["PLAY_SEASON", "TEAM"])
    schema = "PLAY_SEASON string, ID bigint, games bigint, minutes double, impact double, change double, edge_sum double, edge_weight double"
    solved = pooled.groupBy("PLAY_SEASON", "pool").applyInPandas(lambda pool: solve_players(pool, penalty), schema).checkpoint()
    edges = solved.groupBy("PLAY_SEASON").agg((F.sum("edge_sum") / F.sum("edge_weight")).alias("home_edge"))
    return solved.join(edges, "PLAY_SEASON").select(
        "PLAY_SEASON", "ID", "games", "minutes", (F.col("impact") - F.col("home_edge") * F.col("change")).alias("impact"), "home_edge")
