"""How a team did with and without each of its players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import ratio
from boxline.names import GROUP_KEYS
from boxline.operators.game_features import with_outcomes
from boxline.operators.pairs import welch_p_value

# Sums from which counts, means and variances of any set of games follow.  No game lowers any of them: the margin, which
# may be negative, is added to its square, which is never smaller.
SUMS = {"games": "1", "wins": "Is_Winner", "diffs": "int(game_diff IS NOT NULL)", "square": "coalesce(game_diff * game_diff, 0)",
        "square_and_diff": "coalesce(game_diff * game_diff + game_diff, 0)"}


def player_absence_effect(clean: DataFrame, games: DataFrame) -> DataFrame:
    """Per player, team and season: results in games played and missed, and a Welch t-test of the margin.

    Only the team's games from the day of the player's first to that of their
    last count.  Running sums over the team's season give the sums of all
    games in that span as a difference; the missed games are what the played
    ones leave.  All sums are whole numbers, so the differences are exact, and
    no player is matched with the games they missed.  A team-season, one row for
    each game, is summed up in one task.  The running sums never fall, so those of
    a player's last and first day are their largest and smallest, which Spark finds
    without sorting or keeping a row for each player and game.
    """
    rosters = clean.groupBy("GAME_ID", "TEAM").agg(F.collect_set("ID").alias("players"))
    rows = with_outcomes(rosters, games, ["game_date", "players"]).where("PLAY_SEASON IS NOT NULL AND TEAM IS NOT NULL AND game_date IS NOT NULL")
    rows = rows.select(*GROUP_KEYS, "players", F.unix_date("game_date").alias("day"), *[F.expr(c).cast("bigint").alias(name) for name, c in SUMS.items()])
    season = Window.partitionBy(*GROUP_KEYS).orderBy("day")
    until = season.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = season.rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[F.sum(s).over(until).alias(f"{s}_until") for s in SUMS],
                       *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SUMS])
    players = rows.select("*", F.explode("players").alias("ID")).groupBy(*GROUP_KEYS, "ID").agg(
        *[F.sum(s).alias(s) for s in SUMS], *[F.max(f"{s}_until").alias(f"{s}_until") for s in SUMS],
        *[F.min(f"{s}_before").alias(f"{s}_before") for s in SUMS])
    played = {s: F.col(s) for s in SUMS}
    missed = {s: F.col(f"{s}_until") - F.col(f"{s}_before") - F.col(s) for s in SUMS}
    for sums in (played, missed):
        sums["diff"] = sums["square_and_diff"] - sums["square"]

    def variance(g: dict) -> Column:
        n = g["diffs"].cast("double")
        return F.when(n >= 2, (n * g["square"] - g["diff"].cast("double") * g["diff"]) / n / (n - 1))

    table = players.select(
        *GROUP_KEYS, "ID", played["games"].alias("played"), missed["games"].alias("missed"),
        ratio(played["wins"].cast("double"), played["games"]).alias("win_rate_played"),
        ratio(missed["wins"].cast("double"), missed["games"]).alias("win_rate_missed"),
        ratio(played["diff"].cast("double"), played["diffs"]).alias("avg_diff_played"),
        ratio(missed["diff"].cast("double"), missed["diffs"]).alias("avg_diff_missed"),
        played["diffs"].alias("n1"), missed["diffs"].alias("n2"), variance(played).alias("v1"), variance(missed).alias("v2"))
    testable = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    p_val = welch_p_value("avg_diff_played", "v1", "n1", "avg_diff_missed", "v2", "n2")
    return table.withColumn("p_val", F.when(testable, p_val)).drop("n1", "n2", "v1", "v2")
