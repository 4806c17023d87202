"""Team versus opponent: paired features and win-versus-loss t-tests.

The sides of a game, normally two, are gathered once and expanded into pairs, so
the feature table is read and shuffled once.

The t-tests aggregate counts, means and variances per team-season and
feature in one ``groupBy``; only those aggregated rows reach Python, in an
Arrow-batched pandas UDF that evaluates the Welch p-value.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.functions.distributions import welch_test
from boxline.functions.shipping import ship_package

ship_package()


def opponent_values(game_stats: DataFrame, features: list[str]) -> DataFrame:
    """Each team-game row with its opponent's TEAM and values of ``features``.

    Output: GAME_ID, PLAY_SEASON, TEAM1, TEAM2, Is_Winner, then for every
    feature f the columns f__1 (own) and f__2 (opponent).
    """
    side = F.struct("PLAY_SEASON", "TEAM", "Is_Winner", F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    games = game_stats.where("GAME_ID IS NOT NULL").groupBy("GAME_ID").agg(F.collect_list(side).alias("sides"))
    own = games.select("GAME_ID", "sides", F.explode("sides").alias("own"))
    pairs = own.select("GAME_ID", "own", F.explode(F.filter("sides", lambda s: s["TEAM"] != F.col("own.TEAM"))).alias("other"))
    return pairs.select("GAME_ID", "own.PLAY_SEASON", F.col("own.TEAM").alias("TEAM1"), F.col("other.TEAM").alias("TEAM2"), "own.Is_Winner",
                        *[F.col(f"{side}.x")[i].alias(f"{f}__{n}") for i, f in enumerate(features) for n, side in ((1, "own"), (2, "other"))])


def opponent_pairs(game_stats: DataFrame, feature: str = "d_rebounds") -> DataFrame:
    """Each team-game paired with its opponent: both values of one feature and their difference."""
    pairs = opponent_values(game_stats, [feature])
    return pairs.select("GAME_ID", "PLAY_SEASON", "TEAM1", "TEAM2", "Is_Winner",
                        F.col(f"{feature}__1").alias("feature1"), F.col(f"{feature}__2").alias("feature2"),
                        (F.col(f"{feature}__1") - F.col(f"{feature}__2")).alias("feature_diff"))


@F.pandas_udf(T.DoubleType())
def welch_p_value(mean1: pd.Series, var1: pd.Series, n1: pd.Series,
                  mean2: pd.Series, var2: pd.Series, n2: pd.Series) -> pd.Series:
    """Two-sided Welch t-test p-value from per-sample summaries; NULL where undefined."""
    _, _, p = welch_test(mean1.astype(float).fillna(float("nan")), var1.astype(float).fillna(float("nan")),
                         n1.astype(float), mean2.astype(float).fillna(float("nan")),
                         var2.astype(float).fillna(float("nan")), n2.astype(float))
    out = pd.Series(p, index=mean1.index)
    return out.where(out.notna(), None)


def win_loss_ttest(game_stats: DataFrame, features: list[str], seasons: list[str] | None) -> DataFrame:
    """Per team-season and feature: opponent-difference means in wins and losses, Welch p-value."""
    rows = game_stats
    if seasons is not None:
        rows = rows.where(F.col("PLAY_SEASON").isin(seasons))
    pairs = opponent_values(rows, features)
    diffs = pairs.select("PLAY_SEASON", "TEAM1", "Is_Winner", F.inline(F.array(*[
        F.struct(F.lit(f).alias("FEATURE"), (F.col(f"{f}__1") - F.col(f"{f}__2")).alias("d"))
        for f in features])))
    win, loss = F.col("Is_Winner") == 1, F.col("Is_Winner") == 0
    d = F.col("d")
    stats = (diffs.groupBy(F.col("PLAY_SEASON").alias("SEASON"), F.col("TEAM1").alias("TEAM"), "FEATURE")
             .agg(F.count(F.when(win, d)).alias("N_WIN"), F.count(F.when(loss, d)).alias("N_LOSS"),
                  F.avg(F.when(win, d)).alias("MEAN_WIN"), F.avg(F.when(loss, d)).alias("MEAN_LOSS"),
                  F.var_samp(F.when(win, d)).alias("__v1"), F.var_samp(F.when(loss, d)).alias("__v2")))
    testable = (F.col("N_WIN") >= 2) & (F.col("N_LOSS") >= 2) & ((F.col("__v1") > 0) | (F.col("__v2") > 0))
    p = welch_p_value("MEAN_WIN", "__v1", "N_WIN", "MEAN_LOSS", "__v2", "N_LOSS")
    return stats.select("SEASON", "TEAM", "FEATURE", "N_WIN", "N_LOSS", "MEAN_WIN", "MEAN_LOSS",
                        F.when(testable, p).alias("P_VAL"))


def insignificant_count(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per feature: team-seasons tested, and those with P_VAL above alpha."""
    return tests.groupBy("FEATURE").agg(
        F.count("P_VAL").alias("tested"),
        F.count_if(F.col("P_VAL") > alpha).alias("insignificant"))


def _opponent_pairs_sql() -> str:
    from boxline.operators.game_features import GAME_STATS_WITH
    return GAME_STATS_WITH + """
SELECT a.GAME_ID, a.PLAY_SEASON, a.TEAM AS TEAM1, b.TEAM AS TEAM2, a.Is_Winner,
  a.d_rebounds AS feature1, b.d_rebounds AS feature2, a.d_rebounds - b.d_rebounds AS feature_diff
FROM game_stats a JOIN game_stats b ON a.GAME_ID = b.GAME_ID AND a.TEAM <> b.TEAM"""


# Reference SQL (DuckDB dialect): every ordered pair of sides of a game, d_rebounds.
OPPONENT_PAIRS_SQL = _opponent_pairs_sql()
