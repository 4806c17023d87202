"""Team strength, player absence, forecasts and CSV input against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxline import catalog
from boxline.functions import glm
from boxline.functions.distributions import welch_test
from boxline.operators import absence, forecast, history, strength
from boxline.plans.inputs import Inputs
from boxline.sources import BOX_SCORES_SCHEMA, GAMES_SCHEMA, SCHEMAS, read_input
from boxline.sources.scraper_csv import BOX_HEADERS, read_by_header
from tests.conftest import data_root
from tests.test_units import LOADED


def game(number: int, season: str, home: str, visit: str, margin: int | None):
    score = None if margin is None else 100 + margin
    return number, season, dt.date(2012, 1, 1) + dt.timedelta(days=number), home, visit, score, 100, LOADED


def invented_games() -> list[tuple]:
    """Three pools in one season, one of them a chain; a season in which the home edge can't be told."""
    rng = np.random.default_rng(4)
    sides = [(a, b) for pool in ("abcd", "wxyz") for a in pool for b in pool if a != b and rng.random() < 0.8]
    sides += [(f"m{i}", f"m{i + 1}") for i in range(9)]
    rows = [game(i, "s1", a, b, int(rng.integers(-20, 25))) for i, (a, b) in enumerate(sides * 2)]
    rows += [game(900, "s1", "a", "a", 5), game(901, "s1", "a", "b", None), game(902, "s2", "p", "q", 7), game(903, "s2", "p", "q", 9)]
    return rows


def test_strength_is_the_least_squares_fit(spark):
    rows = invented_games()
    got = {(r["PLAY_SEASON"], r["TEAM"]): r for r in strength.opponent_adjusted_strength(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    assert {k: r["pool"] for k, r in got.items()} == {
        k: "a" if k[1] in "abcd" else "w" if k[1] in "wxyz" else "m0" if k[1][0] == "m" else "p" for k in got}
    used = [r for r in rows if r[1] == "s1" and r[3] != r[4] and r[5] is not None]
    teams = sorted({t for r in used for t in r[3:5]})
    design = np.zeros((len(used) + 3, len(teams) + 1))
    for i, r in enumerate(used):
        design[i, [0, 1 + teams.index(r[3]), 1 + teams.index(r[4])]] = 1, 1, -1
    for i, pool in enumerate(("abcd", "wxyz", "m")):  # strengths average 0 in each pool
        design[len(used) + i, 1:] = [t[0] in pool for t in teams]
    fit = np.linalg.lstsq(design, np.array([r[5] - r[6] for r in used] + [0, 0, 0]), rcond=None)[0]
    assert [got["s1", t]["strength"] for t in teams] == pytest.approx(fit[1:].tolist(), abs=1e-8)
    assert got["s1", "a"]["home_edge"] == pytest.approx(fit[0])
    assert got["s1", "a"]["games"] == sum("a" in r[3:5] for r in used)
    assert [got["s2", "p"][c] for c in ("strength", "home_edge", "avg_diff")] == pytest.approx([4, 0, 8])


def test_strength_of_no_games(spark):
    assert strength.opponent_adjusted_strength(spark.createDataFrame([], GAMES_SCHEMA)).count() == 0


def test_absence_matches_brute_force(spark):
    path = os.path.join(data_root(), "odd")
    dates = catalog.games_ingest(spark, path).select(F.col("game_id").alias("GAME_ID"), "game_date").toPandas()
    stats = catalog.game_stats(spark, path).select("PLAY_SEASON", "TEAM", "GAME_ID", "Is_Winner", "game_diff").toPandas().merge(dates)
    played = catalog.clean_box_scores(spark, path).select("GAME_ID", "TEAM", "ID").distinct().toPandas().merge(stats)
    seasons = dict(list(stats.groupby(["PLAY_SEASON", "TEAM"])))
    want = {}
    for (season, team, player), own in played.groupby(["PLAY_SEASON", "TEAM", "ID"]):
        span = seasons[season, team]
        span = span[span["game_date"].between(own["game_date"].min(), own["game_date"].max())]
        there = span["GAME_ID"].isin(own["GAME_ID"])
        want[season, team, player] = span[there], span[~there]
    got = catalog.player_absence_effect(spark, path).collect()
    assert len(got) == len(want) > 0
    for r in got:
        groups = want[r["PLAY_SEASON"], r["TEAM"], r["ID"]]
        assert (r["played"], r["missed"]) == tuple(map(len, groups))
        for name, g in zip(("played", "missed"), groups):
            for column, source in ((f"win_rate_{name}", "Is_Winner"), (f"avg_diff_{name}", "game_diff")):
                mean = g[source].astype(float).mean()
                assert (r[column] is None) if pd.isna(mean) else r[column] == pytest.approx(mean)
        a, b = (g["game_diff"].dropna().astype(float) for g in groups)
        if min(len(a), len(b)) < 2 or a.var() == b.var() == 0:
            assert r["p_val"] is None
        else:
            p = welch_test([a.mean()], [a.var()], [len(a)], [b.mean()], [b.var()], [len(b)])[2][0]
            assert r["p_val"] == pytest.approx(p, abs=1e-9)


def test_absence_keeps_no_row_for_each_player_and_game(spark):
    """Sorting those rows took the most memory of the job."""
    clean = spark.createDataFrame([(1, "a", 7)], "GAME_ID bigint, TEAM string, ID bigint")
    effect = absence.player_absence_effect(clean, spark.createDataFrame([game(1, "s1", "a", "b", 5)], GAMES_SCHEMA))
    assert "SortAggregate" not in effect._jdf.queryExecution().sparkPlan().toString()


def test_forecast_uses_only_the_past(spark):
    path = os.path.join(data_root(), "sf0.001")
    stats, games = catalog.game_stats(spark, path), catalog.games_ingest(spark, path)
    table = forecast.form_differences(stats, games).toPandas()
    rows = stats.toPandas().merge(games.select(F.col("game_id").alias("GAME_ID"), "game_date").toPandas())
    for r in table.sample(40, random_state=1).itertuples():
        form = [rows[(rows["TEAM"] == team) & (rows["PLAY_SEASON"] == r.PLAY_SEASON) & (rows["game_date"] < r.game_date)]["steals"].mean()
                for team in (r.home_team, r.visit_team)]
        assert r.steals == pytest.approx(form[0] - form[1], nan_ok=True)
    got = forecast.pregame_win_forecast(stats, games).toPandas().set_index("GAME_ID")
    seasons = sorted(table["PLAY_SEASON"].unique())
    assert sorted(got["PLAY_SEASON"].unique()) == seasons[1:]
    train = table[table["PLAY_SEASON"] < seasons[-1]].dropna(subset=["home_won", *forecast.FORM_FEATURES])
    kept, beta, exists = glm.fit_full(train[forecast.FORM_FEATURES].to_numpy(float), train["home_won"].to_numpy(float))
    last = table[table["PLAY_SEASON"] == seasons[-1]]
    want = glm.probabilities(last[forecast.FORM_FEATURES].to_numpy(float), kept, beta)
    assert exists and got.loc[last["GAME_ID"], "probability"].to_numpy(float) == pytest.approx(want, abs=1e-6, nan_ok=True)


# Made-up values that a CSV reader could change.
HARD_TEXT = ["a,b", 'say "x"', "two\nlines", "cr\r\nlf", "  padded ", "Żółć", "", None, "back\\slash", "N/A"]


def test_csv_text_survives_and_columns_are_found_by_name(spark, tmp_path):
    names = {f.name: BOX_HEADERS.get(f.name, [f.name.upper()])[-1] for f in BOX_SCORES_SCHEMA.fields}
    order = [*reversed(names), "extra"]
    folder = tmp_path / "box_scores.csv"
    folder.mkdir()
    for part in range(2):
        with open(folder / f"{part}.csv", "w", newline="", encoding="utf-8") as out:
            write = csv.writer(out, lineterminator="\n")
            write.writerow([names.get(c, "EXTRA") for c in order])
            for i, text in enumerate(HARD_TEXT):
                row = {c: "NA" if text is None else text for c in order} | {"game_id": i, "player_id": part, "loaded_at": "2012-01-02 03:00:00.5"}
                write.writerow([row[c] for c in order])
    got = read_input(spark, str(tmp_path), "box_scores").orderBy("player_id", "game_id").collect()
    assert [r["name"] for r in got] == [r["plus_minus"] for r in got] == HARD_TEXT * 2
    assert got[0]["loaded_at"] == dt.datetime(2012, 1, 2, 3, 0, 0, 500_000)


def test_missing_csv_column_is_named(spark, tmp_path):
    (tmp_path / "games.csv").write_text("GAME_ID,PLAY_SEASON\n1,2011/2012\n")
    with pytest.raises(ValueError, match="GAME_DATE"):
        read_by_header(spark, str(tmp_path / "games.csv"), GAMES_SCHEMA)


def test_player_history_sorts_the_lines_once(spark, tmp_path):
    for name in ("box_scores", "games"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    inputs = Inputs(spark, str(tmp_path))
    plan = history.player_team_history(inputs.latest_box(), inputs.current_games())._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [game_id" in line and "team" in line]
    assert len(sorts) == 1 and "player_id" in sorts[0], plan
    assert "Sort [player_id" not in plan
