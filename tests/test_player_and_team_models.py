"""Player impact, shooting skill and turning points against dense or exhaustive solutions."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxline import catalog
from boxline.operators.form import turning_points
from boxline.operators.shooting import Tails, beta_prior
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_impact_equals_the_dense_solution(spark, folder):
    path = os.path.join(data_root(), folder)
    games = catalog.games_ingest(spark, path).toPandas().dropna(subset=["home_team_score", "visit_team_score"])
    games = games[games["home_team"] != games["visit_team"]].set_index("game_id")
    lines = catalog.clean_box_scores(spark, path).select("GAME_ID", "TEAM", "ID", "MIN").toPandas()
    lines = lines[lines["GAME_ID"].isin(games.index)]
    game = games.loc[lines["GAME_ID"]]
    lines["side"] = np.where(lines["TEAM"] == game["home_team"].to_numpy(), 1, np.where(lines["TEAM"] == game["visit_team"].to_numpy(), -1, 0))
    lines = lines[lines["side"] != 0]
    lines = lines[lines.groupby("GAME_ID")["side"].transform("nunique") == 2]
    lines["season"] = games.loc[lines["GAME_ID"], "play_season"].to_numpy()
    got = catalog.player_impact(spark, path).toPandas().set_index(["PLAY_SEASON", "ID"]).sort_index()
    assert len(got) == len(lines[["season", "ID"]].drop_duplicates()) > 0
    for season, rows in lines.groupby("season"):
        weights = rows.assign(w=rows["MIN"] / 48 * rows["side"]).pivot_table(index="GAME_ID", columns="ID", values="w", aggfunc="sum", fill_value=0)
        own = games.loc[weights.index]
        x = np.column_stack([np.ones(len(weights)), weights])
        penalty = np.diag([0.0] + [16.0] * (x.shape[1] - 1))
        fit = np.linalg.solve(x.T @ x + penalty, x.T @ (own["home_team_score"] - own["visit_team_score"]).to_numpy(float))
        part = got.loc[season].loc[weights.columns]
        assert part["impact"].to_numpy() == pytest.approx(fit[1:], abs=1e-7) and part["home_edge"].to_numpy() == pytest.approx(fit[0])
        assert part["games"].tolist() == rows.groupby("ID")["GAME_ID"].nunique().tolist()
        assert part["minutes"].tolist() == pytest.approx(rows.groupby("ID")["MIN"].sum().tolist())


def likelihood(made: np.ndarray, taken: np.ndarray, a: float, b: float) -> float:
    """Log-likelihood of all players' shots under a beta distribution of their rates."""
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(a + m, b + n - m) - beta(a, b) for m, n in zip(made.tolist(), taken.tolist()))


def tails(made: np.ndarray, taken: np.ndarray) -> Tails:
    return Tails(*[np.array([(v > j).sum() for j in range(v.max())]) for v in (made, taken - made, taken)])


def test_shooting_model_has_the_highest_likelihood_and_beats_raw_rates():
    rng = np.random.default_rng(2)
    for a, b in ((8.0, 12.0), (0.6, 2.0), (90.0, 40.0)):
        truth, taken = rng.beta(a, b, 400), rng.integers(1, 60, 400)
        made = rng.binomial(taken, truth)
        found = beta_prior(tails(made, taken))
        best = likelihood(made, taken, *found)
        assert all(best >= likelihood(made, taken, found[0] * f, found[1] * g) for f in (0.5, 0.99, 1, 1.01, 3) for g in (0.5, 0.99, 1, 1.01, 3))
        skill = (made + found[0]) / (taken + sum(found))
        assert np.mean((skill - truth) ** 2) < np.mean((made / taken - truth) ** 2)


def test_shooting_model_at_its_limits():
    counts = lambda *pairs: tails(*np.array(pairs).T)
    assert beta_prior(counts((5, 10), (5, 10), (5, 10))) == (0.5, np.inf)  # more even than chance
    assert beta_prior(counts((0, 1), (1, 1), (1, 1))) == (pytest.approx(2 / 3), np.inf)  # single shots tell nothing about the spread
    assert beta_prior(counts((0, 4), (3, 3))) == (0.0, 0.0)  # all or nothing
    assert beta_prior(counts((0, 4), (0, 3))) == (0.0, np.inf)


def test_shooting_skill_adds_up_the_lines(spark):
    path = os.path.join(data_root(), "odd")
    got = catalog.shooting_skill(spark, path).toPandas()
    lines = catalog.clean_box_scores(spark, path).join(
        catalog.games_ingest(spark, path).select(F.col("game_id").alias("GAME_ID"), "play_season"), "GAME_ID").toPandas()
    lines = lines[(lines["good_3_points"] % 1 == 0) & (lines["three_points_shots"] % 1 == 0) & (lines["good_3_points"] <= lines["three_points_shots"])]
    sums = lines.groupby(["play_season", "ID"])[["good_3_points", "three_points_shots"]].sum().query("three_points_shots > 0")
    own = got[got["rate"] == "three_shots_perc"].set_index(["PLAY_SEASON", "ID"]).loc[sums.index]
    assert own["made"].tolist() == sums["good_3_points"].tolist() and own["attempted"].tolist() == sums["three_points_shots"].tolist()
    assert len(own) == (got["rate"] == "three_shots_perc").sum() and got["skill"].between(0, 1).all()
    assert (got.groupby(["PLAY_SEASON", "rate"])["skill"].std().fillna(0) <= got.groupby(["PLAY_SEASON", "rate"])["raw"].std().fillna(0) + 1e-9).all()


def test_turning_points_equal_exhaustive_search():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 10):
        for _ in range(25):
            values = rng.integers(-4, 5, n) + np.where(np.arange(n) > rng.integers(0, n + 1), 15, 0)
            price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0.0
            options = []
            for cuts in range(n):
                for places in itertools.combinations(range(1, n), cuts):
                    parts = np.split(values, places)
                    options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * cuts, 7), cuts, places))
            assert turning_points(values.astype(float)) == [0, *min(options)[2]]


def test_stretches_cover_each_season(spark):
    path = os.path.join(data_root(), "odd")
    got = catalog.season_turning_points(spark, path).toPandas()
    outcomes = catalog.game_outcomes(spark, path).where("game_diff IS NOT NULL").toPandas()
    groups = ["PLAY_SEASON", "TEAM"]
    assert got.groupby(groups)["games"].sum().to_dict() == outcomes.groupby(groups).size().to_dict()
    total = (got["avg_diff"] * got["games"]).groupby([got[g] for g in groups]).sum()
    assert total.to_numpy() == pytest.approx(outcomes.groupby(groups)["game_diff"].sum().to_numpy())
