"""Named jobs over a data folder.

Each function takes a session and the folder holding the raw tables, each as
``<name>.parquet`` or ``<name>.csv``, reads what it needs with explicit schemas
and returns the result as a DataFrame; those that write tables or fit models
run jobs when called.  They are the entry points a scheduler or notebook
calls; the operators they compose live in ``boxline.operators``.

Jobs that write tables take ``out_dir``, a folder that doesn't hold them yet;
by default it is a new one in the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.names import (
    BOX_FEATURES, CORR_COLUMNS, MARGIN_FEATURES, MODEL_FEATURES, MODEL_SEASONS, RANK_FEATURES, SEQUENTIAL_FEATURES,
    SUCCESS_FEATURES, TTEST_FEATURES, WIN_FEATURES,
)
from boxline.operators import (
    absence, cleaning, corrections, elastic_net, forecast, form, game_features as gf, grouped, history, impact, ingest, linear,
    logistic, outliers, outlook, pairs, quality, roc, seasons as season_tables, shooting, strength,
)
from boxline.plans.inputs import Inputs
from boxline.session import checkpoint_root, scratch_dir


def written(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str | None) -> DataFrame:
    """Write named tables to ``out_dir``; return the first as stored."""
    out_dir = out_dir or scratch_dir(spark, "ingest")
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/{next(iter(tables))}")


def box_score_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current box-score table: the latest delivery of each team-game."""
    return written(spark, {"current_box_scores": Inputs(spark, data_dir).current_box()}, out_dir)


def games_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current games: one row per game with later corrections applied."""
    return written(spark, {"current_games": Inputs(spark, data_dir).current_games()}, out_dir)


def team_dimension_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the team dimension keyed by the unique, non-null team code, and the rejected teams."""
    accepted, rejected = ingest.team_dimension(Inputs(spark, data_dir).raw("teams"))
    return written(spark, {"teams": accepted, "rejected_teams": rejected}, out_dir)


def player_stat_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the season player table with normalised team codes, exact repeats removed."""
    return written(spark, {"player_stat": ingest.normalised_player_stat(Inputs(spark, data_dir).raw("player_stat"))}, out_dir)


def clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of players who played more than two minutes."""
    return Inputs(spark, data_dir).clean()


def box_score_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table of played values that cannot be read as numbers."""
    return written(spark, {"rejected_values": cleaning.box_score_validation(Inputs(spark, data_dir).current_box())}, out_dir)


def box_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-score line that a later delivery added, removed or altered."""
    return corrections.box_score_corrections(Inputs(spark, data_dir).raw("box_scores"))


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team-game with totals, rates, spread and player count."""
    return gf.team_game_totals(Inputs(spark, data_dir).clean())


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per current game: hosting flag, win flag, margin, own score."""
    return gf.game_outcomes(Inputs(spark, data_dir).current_games())


def season_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season per-game averages and season shooting rates."""
    return gf.season_baselines(Inputs(spark, data_dir).team_game_rows())


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season distinct games and per-game averages of the totals."""
    return gf.team_season_stats(Inputs(spark, data_dir).team_game_rows())


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47-column team-game feature table."""
    return Inputs(spark, data_dir).game_stats()


# Season tables -------------------------------------------------------------

def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player name, team and season: games, minutes, points, rebounds, assists."""
    inp = Inputs(spark, data_dir)
    return season_tables.player_season_stats(inp.clean(), inp.current_games())


def win_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent win rate per team-season from the feature table."""
    return season_tables.win_percentage(Inputs(spark, data_dir).game_stats())


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins and mean margin per team, season and venue side."""
    inp = Inputs(spark, data_dir)
    return season_tables.home_away_records(gf.game_outcomes(inp.current_games()))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings from results, ranked within each season."""
    inp = Inputs(spark, data_dir)
    return season_tables.season_standings(gf.game_outcomes(inp.current_games()))


def season_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings joined to team-season averages: the input of the season models."""
    inp = Inputs(spark, data_dir)
    standings = season_tables.season_standings(gf.game_outcomes(inp.current_games()))
    return season_tables.season_model_table(standings, gf.team_season_stats(inp.team_game_rows()))


def extreme_seasons(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n worst and n best team-seasons of the modelled seasons by win percentage."""
    wins = season_tables.win_percentage(Inputs(spark, data_dir).game_stats())
    return season_tables.extreme_seasons(wins, n, MODEL_SEASONS)


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of every team-season by margin, corrected for opponents and home games."""
    return strength.opponent_adjusted_strength(Inputs(spark, data_dir).current_games())


def player_absence_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, team and season: results with the player against those without."""
    inp = Inputs(spark, data_dir)
    return absence.player_absence_effect(inp.clean(), inp.current_games())


def player_impact(spark: SparkSession, data_dir: str, penalty: float = impact.PENALTY) -> DataFrame:
    """Points per 48 minutes that each player adds to the margin, given who else played."""
    inp = Inputs(spark, data_dir)
    return impact.player_impact(inp.clean(), inp.current_games(), penalty)


def shooting_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting rates of every player and season, corrected for luck where a player took few shots."""
    inp = Inputs(spark, data_dir)
    return shooting.shooting_skill(inp.clean(), inp.current_games())


def season_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of games between lasting shifts in each team's score margin."""
    return form.season_turning_points(Inputs(spark, data_dir).current_games())


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half way through each season: every team's expected final wins and its chance of winning its division."""
    inp = Inputs(spark, data_dir)
    return outlook.season_outlook(inp.current_games(), ingest.team_dimension(inp.raw("teams"))[0], inp.raw("seasons"))


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings of every season as known on each day on which results were loaded."""
    return history.standings_as_of(Inputs(spark, data_dir).raw("games"))


def player_team_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the player history: which team each player belonged to and when."""
    inp = Inputs(spark, data_dir)
    return written(spark, {"player_team_history": history.player_team_history(inp.latest_box(), inp.current_games())}, out_dir)


# Data-quality checks -------------------------------------------------------

def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game delivery history and lateness after game day."""
    inp = Inputs(spark, data_dir)
    return quality.delivery_log(inp.raw("box_scores"), inp.current_games())


def team_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team codes of box scores, games and player_stat that match no team."""
    inp = Inputs(spark, data_dir)
    return quality.team_code_validation(inp.raw("box_scores"), inp.raw("games"),
                                        inp.raw("player_stat"), inp.raw("teams"))


def player_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per team-game summed from uncleaned lines with plain-digit points."""
    return quality.player_score_totals(Inputs(spark, data_dir).current_box())


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-games whose summed player points differ from the recorded score."""
    inp = Inputs(spark, data_dir)
    return quality.score_reconciliation(quality.player_score_totals(inp.current_box()),
                                        inp.current_games())


def season_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players seen in each team's box scores per season."""
    inp = Inputs(spark, data_dir)
    return quality.season_roster(inp.latest_box(), inp.current_games())


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of season rosters against the season player table."""
    inp = Inputs(spark, data_dir)
    return quality.roster_reconciliation(quality.season_roster(inp.latest_box(), inp.current_games()),
                                         ingest.normalised_player_stat(inp.raw("player_stat")))


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reconciled roster rows lack a rating or a games-played figure."""
    return quality.roster_coverage(roster_reconciliation(spark, data_dir))


def orphan_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current team-games whose game is missing from the results."""
    inp = Inputs(spark, data_dir)
    return quality.orphan_box_scores(inp.current_box(), inp.raw("games"))


def schedule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, away and total games per team and season in the schedule."""
    return quality.schedule_counts(Inputs(spark, data_dir).current_games())


def schedule_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons whose home and away game counts differ."""
    return quality.schedule_imbalance(schedule_counts(spark, data_dir))


def schedule_vs_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game counts that differ from plan, and games dated outside their season."""
    inp = Inputs(spark, data_dir)
    games = inp.current_games()
    return quality.schedule_vs_calendar(quality.schedule_counts(games), games, inp.raw("seasons"))


def expected_games_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons of the feature table whose game count differs from plan."""
    inp = Inputs(spark, data_dir)
    return quality.expected_games_check(inp.game_stats(), inp.raw("seasons"))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-null values in every column of the feature table."""
    return quality.feature_completeness(Inputs(spark, data_dir).game_stats())


def box_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-games whose totals are implausible taken together."""
    return outliers.box_score_outliers(gf.team_game_totals(Inputs(spark, data_dir).clean()), BOX_FEATURES)


# Opponent pairs and t-tests ------------------------------------------------

def opponent_pairs(spark: SparkSession, data_dir: str, feature: str = "d_rebounds") -> DataFrame:
    """Each team-game paired with its opponent's value of one feature."""
    return pairs.opponent_pairs(Inputs(spark, data_dir).game_stats(), feature)


def win_loss_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-tests of the opponent edge in wins against losses (report features)."""
    return pairs.win_loss_ttest(Inputs(spark, data_dir).game_stats(), TTEST_FEATURES, MODEL_SEASONS)


def win_loss_ttest_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The win-versus-loss t-test for every model feature and every team-season."""
    return pairs.win_loss_ttest(Inputs(spark, data_dir).game_stats(), MODEL_FEATURES, None)


def insignificant_count(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Per report feature, how many team-seasons show no significant difference."""
    return pairs.insignificant_count(win_loss_ttest(spark, data_dir), alpha)


# Whole-table statistics and models ----------------------------------------

def success_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the season win rate with four team-season averages."""
    return linear.success_correlations(season_model_table(spark, data_dir), SUCCESS_FEATURES,
                                       "tot_success")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the 42 numeric feature-table columns."""
    return linear.correlation_matrix(Inputs(spark, data_dir).game_stats(), CORR_COLUMNS)


def rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of season rank on the sixteen team-season averages."""
    table = season_model_table(spark, data_dir)
    return linear.linear_regression(table, "rank", RANK_FEATURES)


def margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of the game margin on nineteen team-game statistics."""
    return linear.linear_regression(Inputs(spark, data_dir).game_stats(), "game_diff", MARGIN_FEATURES)


def stepwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both-direction stepwise AIC selection of a linear margin model."""
    return linear.stepwise_regression(Inputs(spark, data_dir).game_stats(), "game_diff", MARGIN_FEATURES)


def added_feature_gain(spark: SparkSession, data_dir: str, label: str = "game_diff",
                       basic: tuple[str, ...] = ("steals", "blocks"), added: str = "assists") -> DataFrame:
    """Gain in adjusted R-squared from adding one feature to a linear model."""
    return linear.added_feature_gain(Inputs(spark, data_dir).game_stats(), label, list(basic), added)


def win_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of winning on fifteen team-game totals."""
    return logistic.logistic_regression(Inputs(spark, data_dir).game_stats(), "Is_Winner", WIN_FEATURES)


def score_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds and win probability of every team-game under the fitted win model."""
    stats = Inputs(spark, data_dir).shared_game_stats()
    coefficients = logistic.logistic_regression(stats, "Is_Winner", WIN_FEATURES)
    return logistic.score_rows(stats, coefficients, ["GAME_ID", "TEAM", "Is_Winner"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the win model's in-sample scores."""
    return roc.roc_curve(score_games(spark, data_dir)).drop("pos", "neg")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the win model's in-sample scores."""
    return roc.roc_auc(roc.roc_curve(score_games(spark, data_dir)))


def pregame_win_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's chance in each game, from form so far and a model of earlier seasons."""
    inp = Inputs(spark, data_dir)
    return forecast.pregame_win_forecast(inp.game_stats(), inp.current_games())


def elastic_net_cv(spark: SparkSession, data_dir: str, label: str = "game_diff",
                   features: tuple[str, ...] = ("steals", "blocks", "assists")) -> DataFrame:
    """Elastic-net tuning grid by 3 x 10-fold cross-validation, best row flagged."""
    grid, _ = elastic_net.elastic_net_cv(Inputs(spark, data_dir).game_stats(), label, list(features),
                                         ["GAME_ID", "TEAM"])
    return grid


def feature_importance(spark: SparkSession, data_dir: str, label: str = "game_diff",
                       features: tuple[str, ...] = ("steals", "blocks", "assists")) -> DataFrame:
    """Absolute coefficients of the tuned elastic net on scaled features."""
    _, importance = elastic_net.elastic_net_cv(Inputs(spark, data_dir).game_stats(), label,
                                               list(features), ["GAME_ID", "TEAM"])
    return importance


# Per-team-season models ----------------------------------------------------
#
# ``teams`` and ``seasons`` choose the team-seasons to model (None: all), ``features`` the candidates.

def of_teams(stats: DataFrame, teams: list[str] | None) -> DataFrame:
    return stats if teams is None else stats.where(F.col("TEAM").isin(teams))


def forward_selection(spark: SparkSession, data_dir: str, k: int = 5, teams: list[str] | None = None,
                      seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per team-season forward selection of up to k logistic win-model features."""
    stats = of_teams(Inputs(spark, data_dir).game_stats(), teams)
    return grouped.forward_selection(stats, features, seasons, k)


def selection_stability(spark: SparkSession, data_dir: str, k: int = 5, resamples: int = 100, teams: list[str] | None = None,
                        seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per team-season and candidate, how often forward selection chooses it again when the games are resampled."""
    stats = of_teams(Inputs(spark, data_dir).game_stats(), teams)
    return grouped.selection_stability(stats, features, seasons, k, resamples)


def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season deviance share of each feature forward selection added."""
    return grouped.feature_influence(forward_selection(spark, data_dir))


def sequential_deviance(spark: SparkSession, data_dir: str, teams: list[str] | None = None,
                        seasons: list[str] | None = MODEL_SEASONS, features: list[str] = SEQUENTIAL_FEATURES) -> DataFrame:
    """Per team-season deviance share of ten features entered in fixed order."""
    return grouped.sequential_deviance(of_teams(Inputs(spark, data_dir).game_stats(), teams), features, seasons)


def influence_table(spark: SparkSession, data_dir: str, k: int = 5, teams: list[str] | None = None,
                    seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One wide row per team-season of deviance shares, and the win rate."""
    stats = of_teams(Inputs(spark, data_dir).shared_game_stats(), teams)
    selection = grouped.forward_selection(stats, features, seasons, k).checkpoint()
    return grouped.influence_table(selection, season_tables.win_percentage(stats), features)


def selection_frequency(spark: SparkSession, data_dir: str, k: int = 5, teams: list[str] | None = None,
                        seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Share of team-seasons whose selection chose each candidate feature."""
    return grouped.selection_frequency(influence_table(spark, data_dir, k, teams, seasons, features), features)


def cohort_frequency(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Selection frequency within the worst, the best and all team-seasons."""
    stats = Inputs(spark, data_dir).shared_game_stats()
    wins = season_tables.win_percentage(stats)
    selection = grouped.forward_selection(stats, MODEL_FEATURES, MODEL_SEASONS).checkpoint()
    table = grouped.influence_table(selection, wins, MODEL_FEATURES)
    extremes = season_tables.extreme_seasons(wins, n, MODEL_SEASONS)
    return grouped.cohort_frequency(table, extremes, MODEL_FEATURES)


def top_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per team-season, the k selected features that explained most deviance."""
    return grouped.top_features(feature_influence(spark, data_dir), k)


def team_season_logistic(spark: SparkSession, data_dir: str, teams: list[str] | None = None,
                         seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per team-season logistic win model on all candidates: in-sample probabilities."""
    stats = of_teams(Inputs(spark, data_dir).game_stats(), teams)
    return grouped.team_season_logistic(grouped.logistic_scores(stats, features, seasons, with_cv=False))


def best_accuracy(spark: SparkSession, data_dir: str, score: str = "shots_perc") -> DataFrame:
    """Per team-season best cut-off accuracy and AUC of a score column."""
    return roc.best_accuracy(Inputs(spark, data_dir).game_stats(), score)


def logistic_cv(spark: SparkSession, data_dir: str, teams: list[str] | None = None,
                seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per team-season one minus the 10-fold cross-validated Brier score."""
    return grouped.logistic_cv(grouped.logistic_scores(of_teams(Inputs(spark, data_dir).game_stats(), teams), features, seasons))


def prediction_ability(spark: SparkSession, data_dir: str, teams: list[str] | None = None,
                       seasons: list[str] | None = MODEL_SEASONS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per team-season in-sample AUC, best accuracy and CV score of the full model.

    The model scores feed two branches (accuracy and CV), so they are
    checkpointed once instead of refitting every team-season twice.
    """
    stats = of_teams(Inputs(spark, data_dir).game_stats(), teams)
    return grouped.prediction_ability(grouped.logistic_scores(stats, features, seasons).checkpoint())


# Composite jobs ------------------------------------------------------------

def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of findings of every data-quality check, over one input snapshot.

    Four checks read the current box scores, so these are written once instead of being found anew for each.
    """
    from boxline.plans.checks import quality_summary as summary
    inp = Inputs(spark, data_dir, pinned=True)
    return summary(inp, written(spark, {"current_box_scores": inp.current_box()}, None))


def feature_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restartable build of current inputs and derived tables; returns game_stats.

    Without ``out_dir`` the tables go to a folder named after ``data_dir``, where
    the next call finds what a stopped one has finished.
    """
    from boxline.plans.build import feature_build_job as build
    default = f"{checkpoint_root(spark)}/boxline/feature-build-{hashlib.sha1(data_dir.encode()).hexdigest()}"
    return build(spark, data_dir, out_dir or default)


def modeling_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-team-season modelling report as one long digest."""
    from boxline.plans.report import modeling_report as report
    return report(spark, data_dir, out_dir)
