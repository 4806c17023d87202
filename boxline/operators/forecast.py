"""Win forecasts made before a game is played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.operators.logistic import logistic_regression

FORM_FEATURES = ["game_diff", "o_rebounds", "d_rebounds", "assists", "steals", "blocks", "turnovers", "fouls",
                 "shots_perc", "three_shots_perc", "FT_perc"]


def form_differences(game_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Each current game with the home team's form less the visitor's, and whether the home team won.

    Form is the mean of a feature over the team's games of the season on
    earlier days.  Played games and the games to forecast go through one
    window over each team-season, which holds a few rows for each game.
    """
    day = F.unix_date("game_date").alias("day")
    dates = games.select(F.col("game_id").alias("GAME_ID"), day)
    played = game_stats.select("PLAY_SEASON", "GAME_ID", "TEAM", *FORM_FEATURES).join(dates, "GAME_ID")
    sides = F.array(F.struct(F.col("home_team").alias("TEAM"), F.lit(1).alias("sign")),
                    F.struct(F.col("visit_team").alias("TEAM"), F.lit(-1).alias("sign")))
    asked = games.select(F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON"), day, F.inline(sides))
    earlier = Window.partitionBy("PLAY_SEASON", "TEAM").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    form = (played.unionByName(asked, allowMissingColumns=True)
            .select("GAME_ID", "sign", *[F.avg(f).over(earlier).alias(f) for f in FORM_FEATURES]).where("sign IS NOT NULL"))

    def of(sign: int, feature: str) -> Column:
        return F.max(F.when(F.col("sign") == sign, F.col(feature)))

    differences = form.groupBy("GAME_ID").agg(*[(of(1, f) - of(-1, f)).alias(f) for f in FORM_FEATURES])
    results = games.select(F.col("game_id").alias("GAME_ID"), F.col("play_season").alias("PLAY_SEASON"), "game_date", "home_team", "visit_team",
                           (F.col("home_team_score") > F.col("visit_team_score")).cast("int").alias("home_won"))
    return results.join(differences, "GAME_ID")


def pregame_win_forecast(game_stats: DataFrame, games: DataFrame) -> DataFrame:
    """The home team's chance in every game of each season but the first.

    Each season is forecast by a logistic model of all earlier seasons, so
    there are as many fits as seasons.  Null where a predictor is missing or
    the fit has no finite maximum.
    """
    table = form_differences(game_stats, games).checkpoint()
    seasons = [r[0] for r in table.select("PLAY_SEASON").where("PLAY_SEASON IS NOT NULL").distinct().orderBy("PLAY_SEASON").collect()]
    models = []
    for season in seasons[1:]:
        fit = logistic_regression(table.where(F.col("PLAY_SEASON") < season), "home_won", FORM_FEATURES)
        estimates = {r["term"]: r["estimate"] for r in fit.collect()}
        models.append((season, estimates.get("(Intercept)"), [estimates.get(f) or 0.0 for f in FORM_FEATURES]))
    fitted = table.sparkSession.createDataFrame(models, "PLAY_SEASON string, intercept double, slopes array<double>")
    link = F.col("intercept")
    for i, feature in enumerate(FORM_FEATURES):
        link = link + F.col("slopes")[i] * F.col(feature)
    return (table.join(F.broadcast(fitted), "PLAY_SEASON")  # one row for each season
            .select("GAME_ID", "PLAY_SEASON", "game_date", "home_team", "visit_team", "home_won", (1.0 / (1.0 + F.exp(-link))).alias("probability")))
