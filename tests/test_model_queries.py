"""The model queries against fits written out in plain NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from boxline import catalog
from boxline.names import GROUP_KEYS, MARGIN_FEATURES, MODEL_FEATURES, MODEL_SEASONS, WIN_FEATURES
from tests.conftest import data_root

FEW = ["steals", "d_rebounds", "shots_perc"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def stats(spark, folder) -> pd.DataFrame:
    return catalog.game_stats(spark, folder).toPandas()


def logit(x: pd.DataFrame, y: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Coefficients, their errors, fitted probabilities and deviance by plain Newton steps on scaled features."""
    scale = np.append(1.0, x.std().to_numpy(float))
    design, labels = np.column_stack([np.ones(len(x)), x.to_numpy(float)]) / scale, y.to_numpy(float)
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ beta))
        information = (design.T * (p * (1 - p))) @ design
        beta += np.linalg.solve(information, design.T @ (labels - p))
    p = 1 / (1 + np.exp(-design @ beta))
    return beta / scale, np.sqrt(np.diag(np.linalg.inv(information))) / scale, p, float(-2 * np.log(np.where(labels == 1, p, 1 - p)).sum())


def rss(rows: pd.DataFrame, features: list[str]) -> float:
    design, y = np.column_stack([np.ones(len(rows)), rows[features]]).astype(float), rows["game_diff"].to_numpy(float)
    return float(((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).sum())


def test_win_model_and_its_scores(spark, folder, stats):
    rows = stats.dropna(subset=WIN_FEATURES)
    beta, errors, p, deviance = logit(rows[WIN_FEATURES], rows["Is_Winner"])
    got = catalog.win_logistic(spark, folder).toPandas()
    assert got["term"].tolist() == ["(Intercept)", *WIN_FEATURES]
    assert got["estimate"].to_numpy() == pytest.approx(beta, rel=1e-5, abs=1e-8)
    assert got["std_error"].to_numpy() == pytest.approx(errors, rel=1e-4)
    assert got["residual_deviance"][0] == pytest.approx(deviance)
    assert got["aic"][0] == pytest.approx(deviance + 2 * len(beta))
    scores = catalog.score_games(spark, folder).toPandas().set_index(["GAME_ID", "TEAM"])
    assert len(scores) == len(stats)
    own = scores.loc[list(zip(rows["GAME_ID"], rows["TEAM"])), "probability"]
    assert own.to_numpy(float) == pytest.approx(p, abs=1e-6)


def test_added_feature_gain(spark, folder, stats):
    def adjusted(features: list[str]) -> float:
        rows = stats.dropna(subset=["game_diff", *features])
        return 1 - rss(rows, features) / rss(rows, []) * (len(rows) - 1) / (len(rows) - len(features) - 1)

    got = catalog.added_feature_gain(spark, folder).first()
    assert got["gain"] == pytest.approx(adjusted(["steals", "blocks", "assists"]) - adjusted(["steals", "blocks"]))


def test_stepwise_takes_the_best_move_each_time(spark, folder, stats):
    rows = stats.dropna(subset=["game_diff", *MARGIN_FEATURES])
    chosen: set[str] = set()

    def aic(features: set[str]) -> float:
        kept = [f for f in MARGIN_FEATURES if f in features]
        rank = np.linalg.matrix_rank(np.column_stack([np.ones(len(rows)), rows[kept] / rows[kept].std()]).astype(float))
        return len(rows) * np.log(rss(rows, kept) / len(rows)) + 2 * rank

    steps = catalog.stepwise_regression(spark, folder).toPandas()
    assert len(steps) > 2
    for step in steps.iloc[1:].itertuples():
        best = min(aic(chosen ^ {f}) for f in MARGIN_FEATURES)
        chosen ^= {step.feature}
        assert step.aic == pytest.approx(aic(chosen)) == pytest.approx(best)
    if len(steps) <= 15:
        assert min(aic(chosen ^ {f}) for f in MARGIN_FEATURES) > aic(chosen) - 1e-4


def test_team_season_fits_and_held_out_scores(spark, folder, stats):
    team = stats["TEAM"].min()
    got = catalog.team_season_logistic(spark, folder, [team], None, FEW).toPandas()
    assert set(got["TEAM"]) == {team}
    checked = 0
    for season, rows in stats[stats["TEAM"] == team].dropna(subset=FEW).groupby("PLAY_SEASON"):
        own = got[got["PLAY_SEASON"] == season].set_index("GAME_ID").loc[rows["GAME_ID"], "probability"].to_numpy(float)
        if not np.isnan(own).any():
            assert own == pytest.approx(logit(rows[FEW], rows["Is_Winner"])[2], abs=1e-6)
            checked += 1
    assert checked


def test_cohorts_and_top_features_follow_from_the_selection(spark, folder):
    shares = catalog.feature_influence(spark, folder).toPandas()
    top = catalog.top_features(spark, folder, k=2).toPandas()
    want = shares.sort_values("variance_diff", ascending=False, kind="stable").groupby(GROUP_KEYS).head(2)
    assert len(top) == len(want) > 0
    for key, rows in want.groupby(GROUP_KEYS):
        own = top[(top["PLAY_SEASON"] == key[0]) & (top["TEAM"] == key[1])].sort_values("position")
        assert own["feature"].tolist() == rows["feature"].tolist() and own["position"].tolist() == list(range(1, len(rows) + 1))
        assert own["variance_diff"].tolist() == pytest.approx(rows["variance_diff"].tolist())
    groups = {tuple(g) for g in catalog.forward_selection(spark, folder).select(*GROUP_KEYS).distinct().collect()}
    cohorts = {"all": groups}
    for row in catalog.extreme_seasons(spark, folder, 3).collect():
        cohorts.setdefault(row["cohort"], set()).add((row["PLAY_SEASON"], row["TEAM"]))
    often = catalog.cohort_frequency(spark, folder, 3).toPandas()
    assert set(often["cohort"]) == set(cohorts) and len(often) == len(cohorts) * len(MODEL_FEATURES)
    for row in often.itertuples():
        members = cohorts[row.cohort] & groups
        chosen = sum((s.PLAY_SEASON, s.TEAM) in members for s in shares[shares["feature"] == row.feature].itertuples())
        assert (row.teams, row.selected, row.share) == (len(members), chosen, pytest.approx(chosen / len(members)))


def test_influence_queries_follow_from_the_selection(spark, folder, stats):
    chosen = catalog.forward_selection(spark, folder, k=2, features=FEW).toPandas()
    wide = catalog.influence_table(spark, folder, k=2, features=FEW).toPandas().set_index(GROUP_KEYS)
    assert len(wide) == len(chosen[GROUP_KEYS].drop_duplicates()) == len(stats[stats["PLAY_SEASON"].isin(MODEL_SEASONS)][GROUP_KEYS].drop_duplicates())
    for key, steps in chosen.sort_values("step").groupby(GROUP_KEYS):
        deviance = steps["deviance"].to_numpy()
        shares = dict(zip(steps["feature"][1:], 100 * -np.diff(deviance) / deviance[0]))
        assert wide.loc[key, FEW].to_numpy(float) == pytest.approx([shares.get(f, np.nan) for f in FEW], nan_ok=True)
        games = stats[(stats["PLAY_SEASON"] == key[0]) & (stats["TEAM"] == key[1])]
        assert wide.loc[key, "win_perc"] == pytest.approx(games["Is_Winner"].mean(), abs=0.00501)
    often = catalog.selection_frequency(spark, folder, k=2, features=FEW).toPandas().set_index("feature")
    assert often.loc[FEW, "selected"].tolist() == [int((chosen["feature"] == f).sum()) for f in FEW]
    assert often["share"].to_numpy() == pytest.approx(often["selected"] / len(wide))


def test_insignificant_count(spark, folder):
    tests = catalog.win_loss_ttest(spark, folder).toPandas().dropna(subset=["P_VAL"])
    got = catalog.insignificant_count(spark, folder).toPandas().set_index("FEATURE")
    for feature, rows in tests.groupby("FEATURE"):
        assert tuple(got.loc[feature, ["tested", "insignificant"]]) == (len(rows), (rows["P_VAL"] > 0.05).sum())


def test_elastic_net_solution_is_optimal(spark, folder, stats):
    grid = catalog.elastic_net_cv(spark, folder).toPandas()
    best = grid[grid["best"]].iloc[0]
    assert len(grid) == 9 and grid["best"].sum() == 1 and best["rmse"] == grid["rmse"].min()
    names = ["steals", "blocks", "assists"]
    importance = catalog.feature_importance(spark, folder).toPandas().set_index("feature").loc[names]
    assert (importance["importance"] == importance["coefficient"].abs()).all()
    rows = stats.dropna(subset=["game_diff", *names])
    x = (rows[names] - rows[names].mean()) / rows[names].std(ddof=0)
    beta = importance["coefficient"].to_numpy() / rows[names].std().to_numpy() * rows[names].std(ddof=0).to_numpy()
    y = rows["game_diff"] - rows["game_diff"].mean()
    slope = (x.T @ (y - x @ beta)).to_numpy() / len(rows) - best["lambda"] * (1 - best["alpha"]) * beta
    # At the optimum the slope equals the absolute penalty for features in the model and stays below it for others.
    penalty = best["lambda"] * best["alpha"]
    assert np.where(beta != 0, slope, 0) == pytest.approx(penalty * np.sign(beta), abs=1e-6)
    assert (np.abs(slope) <= penalty + 1e-6).all()


def test_report_holds_the_single_queries(spark, folder):
    report = catalog.modeling_report(spark, folder).toPandas()
    often = catalog.selection_frequency(spark, folder).toPandas().set_index("feature")["share"]
    own = report[report["section"] == "selection_frequency"].set_index("feature")["value"]
    assert own.loc[often.index].to_numpy() == pytest.approx(often.to_numpy())
    count = catalog.insignificant_count(spark, folder).toPandas().set_index("FEATURE")["insignificant"]
    own = report[report["section"] == "insignificant_count"].set_index("feature")["value"]
    assert own.loc[count.index].tolist() == count.tolist()
