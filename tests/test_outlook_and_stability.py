"""Season outlooks against full enumeration; selection stability against one selection after another."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest

from boxline import catalog
from boxline.functions import glm
from boxline.operators import outlook
from boxline.sources import GAMES_SCHEMA
from tests.conftest import data_root
from tests.test_units import LOADED


def test_title_chances_equal_full_enumeration():
    wins = np.array([3, 4, 2])
    # Invented games to come: three within the division, two against others.
    games = [(0, 1, 0.7), (1, 2, 0.4), (2, 0, 0.5), (0, None, 0.8), (None, 2, 0.3)]
    sides = [(g, team, home, p) for g, (a, b, p) in enumerate(games) for team, home in ((a, True), (b, False)) if team is not None]
    game, team, at_home, chance = map(np.array, zip(*sides))
    want = np.zeros(3)
    for results in itertools.product((True, False), repeat=len(games)):
        final, weight = wins.astype(float), 1.0
        for home_won, (a, b, p) in zip(results, games):
            weight *= p if home_won else 1 - p
            winner = a if home_won else b
            if winner is not None:
                final[winner] += 1
        first = final == final.max()
        want += weight * first / first.sum()
    got = outlook.title_chances(wins, game, team, at_home, chance, np.random.default_rng(1))
    assert got == pytest.approx(want, abs=0.02) and got.sum() == pytest.approx(1.0)


def test_outlook_splits_the_season_in_its_middle(spark):
    day = lambda n: dt.date(2012, 1, 1) + dt.timedelta(days=n)
    rows = [(1, "s", day(0), "a", "b", 110, 100, LOADED), (2, "s", day(4), "b", "a", 100, 104, LOADED),
            (3, "s", day(5), "a", "b", 1, 99, LOADED),         # on the half day: still to come
            (4, "s", day(1), "c", "a", None, None, LOADED),     # postponed: still to come
            (5, "s", day(1), "a", "a", 100, 90, LOADED), (6, "other", day(1), "a", "b", 100, 90, LOADED),
            (7, "s", None, "a", "x", 100, 90, LOADED)]
    teams = spark.createDataFrame([("a", "d"), ("b", "d"), ("c", "e"), ("x", None)], "prefix_2 string, division string")
    seasons = spark.createDataFrame([("s", day(0), day(11))], "play_season string, first_day date, last_day date")
    got = outlook.season_outlook(spark.createDataFrame(rows, GAMES_SCHEMA), teams, seasons).toPandas().set_index("TEAM")
    assert sorted(got.index) == ["a", "b", "c"] and set(got["half_day"]) == {day(5)}
    assert got["wins"].to_dict() == {"a": 2, "b": 0, "c": 0} and got["to_come"].to_dict() == {"a": 3, "b": 1, "c": 1}
    # Two games fit exactly (a is 7 points better, home games bring 3), so there is no noise: a wins against b and x, and
    # wins in c's hall too, because c has no rating and a's is 3.5.
    assert got["expected_wins"].to_dict() == {"a": 5.0, "b": 0.0, "c": 0.0}
    assert got["title_chance"].to_dict() == {"a": 1.0, "b": 0.0, "c": 1.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outlook_adds_up(spark, folder):
    got = catalog.season_outlook(spark, os.path.join(data_root(), folder)).toPandas()
    assert len(got) and not got.duplicated(["PLAY_SEASON", "TEAM"]).any()
    assert got.groupby(["PLAY_SEASON", "division"])["title_chance"].sum().to_numpy() == pytest.approx(1.0)
    assert ((got["expected_wins"] >= got["wins"]) & (got["expected_wins"] <= got["wins"] + got["to_come"] + 1e-9)).all()


def test_resampled_selections_equal_single_ones():
    rng = np.random.default_rng(0)
    for n in (60, 12, 3):
        x = rng.normal(size=(n, 12))
        x[:, 10], x[:, 5] = x[:, 0], 1.0
        y = (2 * x[:, 1] + x[:, 2] + rng.normal(size=n) > 0).astype(float)
        draws = rng.integers(0, n, (20, n))
        want = np.zeros((20, 12), dtype=bool)
        for i, draw in enumerate(draws):
            want[i, [j for _, j, _, _ in glm.forward_select(x[draw], y[draw])[1:]]] = True
        assert (glm.forward_select_resampled(x, y, draws) == want).all()


def test_selection_equals_fits_of_every_candidate_but_needs_few_of_them(monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 16))
    x = np.hstack([x, x / 3.0 - 1.0])
    fitted, race = [], glm.race
    monkeypatch.setattr(glm, "race", lambda basis, *more: fitted.append(len(basis)) or race(basis, *more))
    for signal in (0.3, 1.0, 8.0):
        y = (signal * (x[:, 3] + x[:, 7] - x[:, 1]) + rng.logistic(size=80) > 0).astype(float)
        want, best = [], glm.fit_logistic(np.ones((1, 80, 1)), y)[1][0] + 2.0
        while len(want) < 5:
            designs = {j: np.column_stack([np.ones(80), x[:, [*want, j]]]) for j in range(32) if j % 16 not in {w % 16 for w in want}}
            aics = {j: glm.fit_logistic(design[None], y)[1][0] + 2.0 * (len(want) + 2) for j, design in designs.items()}
            j = next(j for j, aic in aics.items() if aic <= min(aics.values()) + 1e-7)
            if aics[j] >= best - 1e-7:
                break
            want, best = [*want, j], aics[j]
        got = glm.forward_select(x, y)
        assert [j for _, j, _, _ in got[1:]] == want and got[-1][3] == pytest.approx(best, abs=1e-6)
    assert np.mean(fitted) < 10
