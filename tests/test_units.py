"""Hand-checked cases for cleaning, features, standings and the statistics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxline.functions import glm
from boxline.functions.columns import read_number, read_numbers, split_piece
from boxline.functions.distributions import welch_test
from boxline.operators import cleaning, game_features as gf, ingest, linear, logistic, pairs, roc
from boxline.operators import seasons
from boxline.sources import BOX_SCORES_SCHEMA, GAMES_SCHEMA

LOADED = dt.datetime(2012, 1, 2, 3, 0, 0)

# Two invented games: (game_id, team, name, player_id, min, fg, fg3, ft, oreb, dreb,
# reb, ast, stl, blk, tov, pf, plus_minus, pts).
PLAYER_LINES = [
    (1, "a", "A1", 1, "30", "5-10", "1-3", "1-2", "1", "4", "5", "3", "1", "0", "2", "2", "+8", "12"),
    (1, "a", "A2", 2, "20", "3-6", "0-1", "0-0", "0", "2", "2", "1", "0", "1", "1", "3", "+4", "6"),
    (1, "a", "A3", 3, "2", "1-1", "0-0", "0-0", "0", "0", "0", "0", "0", "0", "0", "0", "0", "2"),
    (1, "b", "B1", 4, "35", "4-12", "2-5", "2-2", "2", "3", "5", "2", "1", "0", "3", "1", "-8", "12"),
    (1, "b", "B2", 5, "DNP", None, None, None, None, None, None, None, None, None, None, None, None, None),
    (2, "a", "A1", 1, "28", "3-9", "0-2", "0-0", "1", "2", "3", "1", "0", "0", "1", "1", "-5", "6"),
    (2, "a", "A2", 2, "22", "2-5", "0-0", "0-0", "1", "1", "2", "1", "1", "0", "0", "2", "-3", "4"),
    (2, "b", "B1", 4, "33", "4-8", "1-2", "1-1", "0", "5", "5", "4", "2", "1", "1", "2", "+5", "10"),
    (2, "b", "B2", 5, "3", "2-2", "0-0", "0-0", "0", "1", "1", "0", "0", "0", "0", "1", "+1", "4"),
]
GAME_ROWS = [
    (1, "2011/2012", dt.date(2011, 12, 26), "a", "b", 20, 12, LOADED),
    (2, "2011/2012", dt.date(2011, 12, 28), "b", "a", 15, 10, LOADED),
]


@pytest.fixture(scope="module")
def two_games(spark):
    box = spark.createDataFrame([r + (LOADED,) for r in PLAYER_LINES], BOX_SCORES_SCHEMA)
    games = spark.createDataFrame(GAME_ROWS, GAMES_SCHEMA)
    return box, games


def test_minutes_filter_keeps_only_played_lines(spark):
    values = ["2", "2.5", "DNP", "NaN", "12:30", None, " 7 ", "inf", "1d"]
    df = spark.createDataFrame([(v,) for v in values], "min string")
    kept = [r["min"] for r in cleaning.played(df).collect()]
    assert kept == ["2.5", " 7 "]


def test_made_attempted_split(spark):
    df = spark.createDataFrame([("5-10",), ("5",), ("5-10-2",), ("--",), ("5/11",)], "fg string")
    got = [(r[0], r[1]) for r in df.select(split_piece("fg", 0), split_piece("fg", 1)).collect()]
    assert got == [(5.0, 10.0), (5.0, None), (5.0, 10.0), (None, None), (None, None)]


def test_player_lines_are_read_without_regular_expressions(two_games):
    """They took most of the time of reading large tables."""
    plan = cleaning.clean_box_scores(two_games[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "RLIKE" not in plan


def test_numbers_are_read_only_from_plain_text(spark):
    # Invented values, spoiled on purpose.
    plain = {"+3": 3.0, " .5 \t": 0.5, "5.": 5.0, "1E-3": 0.001, "\n7\n": 7.0}
    other = ["1e400", "NaN", "Infinity", "2f", "0x10", "", "  ", "-", "1-2", "e5", "5 5", "1_0", None]
    df = spark.createDataFrame([(v,) for v in [*plain, *other]], "text string")
    assert [r[0] for r in df.select(read_number("text")).collect()] == [*plain.values(), *[None] * len(other)]


def test_signed_numbers_read(spark):
    df = spark.createDataFrame([("+8",), ("-3",), ("—",), ("",)], "v string")
    assert [r[0] for r in df.select(read_number("v")).collect()] == [8.0, -3.0, None, None]


def test_two_game_feature_table(spark, two_games):
    box, games = two_games
    clean = cleaning.clean_box_scores(ingest.current_box_scores(box))
    assert clean.count() == 7
    stats = gf.game_stats(gf.team_game_rows(gf.team_game_totals(clean), ingest.current_games(games)))
    got = {(r["GAME_ID"], r["TEAM"]): r for r in stats.collect()}
    expected = {
        (1, "a"): (1, 1, 8, 18, 0.5, 0.5, 4.242641, 2, 1.285714, 1.153846),
        (1, "b"): (0, 0, -8, 12, 0.333333, 1.0, 0.0, 1, 0.923077, 0.733333),
        (2, "a"): (0, 0, -5, 10, 0.357143, None, 1.414214, 2, 0.714286, 0.824176),
        (2, "b"): (1, 1, 5, 14, 0.6, 1.0, 4.242641, 2, 1.076923, 1.32),
    }
    cols = ["Is_Hosting", "Is_Winner", "game_diff", "points", "shots_perc", "FT_perc", "points_std",
            "Players_counter", "points_relative", "shots_perc_relative"]
    for key, values in expected.items():
        for col, want in zip(cols, values):
            have = got[key][col]
            if want is None:
                assert have is None, (key, col)
            else:
                assert have == pytest.approx(want, abs=1e-6), (key, col)


def test_standings_tie_breaks_by_team(spark, two_games):
    _, games = two_games
    standings = {r["TEAM"]: r for r in seasons.season_standings(gf.game_outcomes(games)).collect()}
    assert standings["a"]["rank"] == 1 and standings["b"]["rank"] == 2
    assert standings["a"]["tot_avg_diff"] == pytest.approx(1.5)
    assert standings["b"]["tot_avg_diff"] == pytest.approx(-1.5)


def test_later_delivery_replaces_earlier_whole(spark):
    early, late = LOADED, LOADED + dt.timedelta(days=2)
    line = PLAYER_LINES[0]
    rows = [line + (early,), PLAYER_LINES[1] + (early,), line[:17] + ("13",) + (late,),
            line[:17] + ("13",) + (late,)]
    box = spark.createDataFrame(rows, BOX_SCORES_SCHEMA)
    current = ingest.current_box_scores(box).collect()
    assert len(current) == 1 and current[0]["pts"] == "13"
    again = ingest.current_box_scores(ingest.current_box_scores(box)).collect()
    assert again == current


def test_games_correction_prefers_latest_then_higher_scores(spark):
    rows = [(1, "2011/2012", dt.date(2011, 12, 26), "a", "b", 90, 80, LOADED),
            (1, "2011/2012", dt.date(2011, 12, 26), "a", "b", 91, 80, LOADED + dt.timedelta(hours=5)),
            (1, "2011/2012", dt.date(2011, 12, 26), "a", "b", None, 80, LOADED + dt.timedelta(hours=5)),
            (2, "2011/2012", dt.date(2011, 12, 27), "a", "b", None, None, LOADED)]
    got = {r["game_id"]: r for r in ingest.current_games(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()}
    assert got[1]["home_team_score"] == 91
    assert got[2]["home_team_score"] is None


def test_welch_example():
    wins, losses = np.array([5, 7, 3, 9.0]), np.array([-2, 1, -4, 0, 2.0])
    t, df, p = welch_test([wins.mean()], [wins.var(ddof=1)], [4], [losses.mean()], [losses.var(ddof=1)], [5])
    assert t[0] == pytest.approx(3.925605, abs=1e-6)
    assert df[0] == pytest.approx(6.329621, abs=1e-6)
    assert p[0] == pytest.approx(0.006970624, abs=1e-9)


def test_welch_single_win_is_null(spark):
    # Made-up team-season rows: one win and three losses.
    rows = [("s", 1, "x", "y", 1, 5.0, 1.0), ("s", 2, "x", "y", 0, 2.0, 3.0),
            ("s", 3, "x", "y", 0, 1.0, 4.0), ("s", 4, "x", "y", 0, 0.0, 2.0)]
    stats = spark.createDataFrame(rows, "PLAY_SEASON string, GAME_ID long, TEAM string, other string, "
                                        "Is_Winner int, f double, g double")
    long = stats.select("PLAY_SEASON", "GAME_ID", "TEAM", "Is_Winner", "f").unionByName(
        stats.select("PLAY_SEASON", "GAME_ID", F.col("other").alias("TEAM"),
                     (1 - F.col("Is_Winner")).alias("Is_Winner"), F.col("g").alias("f")))
    result = {r["TEAM"]: r for r in pairs.win_loss_ttest(long, ["f"], None).collect()}
    assert result["x"]["N_WIN"] == 1 and result["x"]["P_VAL"] is None
    assert result["x"]["MEAN_WIN"] == pytest.approx(4.0)


def test_opponent_differences_cancel(spark, two_games):
    box, games = two_games
    stats = gf.build_game_stats(ingest.current_box_scores(box), ingest.current_games(games))
    rows = pairs.opponent_pairs(stats, "points").collect()
    assert len(rows) == 4
    by_game = {}
    for r in rows:
        by_game.setdefault(r["GAME_ID"], []).append(r["feature_diff"])
    assert all(sum(v) == 0 for v in by_game.values())


def test_ols_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    rows = {r["term"]: r for r in linear.linear_regression(df, "y", ["x"]).collect()}
    assert rows["(Intercept)"]["estimate"] == pytest.approx(2.2)
    assert rows["x"]["estimate"] == pytest.approx(0.6)
    assert rows["x"]["std_error"] == pytest.approx(0.282843, abs=1e-6)
    assert rows["x"]["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert rows["x"]["r_squared"] == pytest.approx(0.6)
    assert rows["x"]["adj_r_squared"] == pytest.approx(0.466667, abs=1e-6)
    corr = linear.correlation_matrix(df, ["x", "y"]).where("feature_x = 'x' AND feature_y = 'y'").first()
    assert corr["corr"] == pytest.approx(0.774597, abs=1e-6)


def test_ols_matches_numpy_and_drops_dependent_column(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = 1.0 + x @ np.array([0.5, -2.0, 1.5]) + rng.normal(size=200)
    rows = [tuple(map(float, r)) + (float(r[0] + r[1]),) + (float(v),) for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    got = {r["term"]: r["estimate"] for r in linear.linear_regression(df, "y", ["a", "b", "c", "d"]).collect()}
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(200), x], y, rcond=None)
    assert got["d"] is None
    assert [got["(Intercept)"], got["a"], got["b"], got["c"]] == pytest.approx(list(coef), rel=1e-9)


LOGIT_X = [0, 0, 0, 0, 1, 1, 1, 1]
LOGIT_Y = [1, 0, 0, 0, 1, 1, 1, 0]


def test_logistic_example(spark):
    df = spark.createDataFrame([(float(a), b) for a, b in zip(LOGIT_X, LOGIT_Y)], "x double, Is_Winner int")
    rows = {r["term"]: r for r in logistic.logistic_regression(df, "Is_Winner", ["x"]).collect()}
    assert rows["(Intercept)"]["estimate"] == pytest.approx(-math.log(3), abs=1e-6)
    assert rows["x"]["estimate"] == pytest.approx(2 * math.log(3), abs=1e-6)
    assert rows["x"]["null_deviance"] == pytest.approx(11.090355, abs=1e-6)
    assert rows["x"]["residual_deviance"] == pytest.approx(8.997362, abs=1e-6)


def test_auc_and_best_accuracy(spark):
    rows = [("s", "t", float(a), b) for a, b in zip(LOGIT_X, LOGIT_Y)]
    df = spark.createDataFrame(rows, "PLAY_SEASON string, TEAM string, score double, Is_Winner int")
    r = roc.best_accuracy(df, "score").first()
    assert r["auc"] == pytest.approx(0.75)
    assert r["accuracy"] == pytest.approx(0.75)
    curve = roc.roc_curve(df, "score")
    assert roc.roc_auc(curve).first()["auc"] == pytest.approx(0.75)
    negated = roc.roc_curve(df.withColumn("score", -F.col("score")), "score")
    assert roc.roc_auc(negated).first()["auc"] == pytest.approx(0.25)


def test_roc_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.normal(size=300), 1)
    labels = (rng.random(300) < 1 / (1 + np.exp(-scores))).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "p double, Is_Winner int")
    curve = {r["threshold"]: r for r in roc.roc_curve(df, "p").collect()}
    for t in np.unique(scores):
        row = curve[float(t)]
        assert row["tp"] == int(((scores >= t) & (labels == 1)).sum())
        assert row["fp"] == int(((scores >= t) & (labels == 0)).sum())
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert roc.roc_auc(roc.roc_curve(df, "p")).first()["auc"] == pytest.approx(brute)


def test_glm_rescaling_changes_nothing():
    rng = np.random.default_rng(11)
    X = rng.normal(size=(60, 4))
    y = (rng.random(60) < 1 / (1 + np.exp(-X[:, 0]))).astype(float)
    a = glm.forward_select(X, y, 3)
    b = glm.forward_select(X * np.array([10.0, 0.01, 3.0, 1e3]), y, 3)
    assert [r[1] for r in a] == [r[1] for r in b]
    assert [r[2] for r in a] == pytest.approx([r[2] for r in b], rel=1e-6)


# The two invented games above, as a scraper CSV export with its own headers.
SCRAPER_CSV = """GAME_ID,TEAM,NAME,ID,MIN,FG,3PT,FT,OREB,DREB,REB,AST,STL,BLK,TO,PF,+/-,PTS
1,a,A1,1,30,5-10,1-3,1-2,1,4,5,3,1,0,2,2,+8,12
1,a,A2,2,20,3-6,0-1,0-0,0,2,2,1,0,1,1,3,+4,6
1,a,A3,3,2,1-1,0-0,0-0,0,0,0,0,0,0,0,0,0,2
1,b,B1,4,35,4-12,2-5,2-2,2,3,5,2,1,0,3,1,-8,12
1,b,B2,5,DNP,,,,,,,,,,,,,
2,a,A1,1,28,3-9,0-2,0-0,1,2,3,1,0,0,1,1,-5,6
2,a,A2,2,22,2-5,0-0,0-0,1,1,2,1,1,0,0,2,-3,4
2,b,B1,4,33,4-8,1-2,1-1,0,5,5,4,2,1,1,2,+5,10
2,b,B2,5,3,2-2,0-0,0-0,0,1,1,0,0,0,0,1,+1,4
"""


def test_scraper_csv_reads_like_the_table(spark, two_games, tmp_path):
    from boxline.sources.scraper_csv import read_scraper_csv
    path = tmp_path / "players.csv"
    path.write_text(SCRAPER_CSV)
    box, games = two_games
    from_csv = read_scraper_csv(spark, str(path), LOADED)
    assert from_csv.columns == box.columns
    got = sorted(map(tuple, cleaning.clean_box_scores(from_csv).collect()))
    want = sorted(map(tuple, cleaning.clean_box_scores(box).collect()))
    assert got == want


def test_repeats_are_found_without_a_table_of_whole_lines(spark):
    lines = [(1, "a", "A1", 1, "5", stamp) for stamp in ("2011-01-01", "2011-01-02", "2011-01-02")] + [(1, "a", "A1", 1, None, "2011-01-02")] * 2
    box = spark.createDataFrame(lines, "game_id long, team string, name string, player_id long, pts string, loaded_at string")
    current = ingest.current_box_scores(box)
    assert sorted(current.collect(), key=str) == sorted([lines[1], lines[3]], key=str)
    assert "Aggregate" not in current._jdf.queryExecution().executedPlan().toString()


def test_unusual_text_among_plain_numbers(spark):
    # Made-up values: none but the plain numbers may be read.
    texts = ["7", "+8", "-1.5", "1e2", " 4\t", "NaN", "1d", "0x10", "\x014", "1,5", "", None, "9" * 400]
    row = spark.createDataFrame([(texts,)], "t array<string>")
    read = row.select(read_numbers([row.t[i] for i in range(len(texts))])).first()[0]
    assert read == [7.0, 8.0, -1.5, 100.0, 4.0] + [None] * 8
    assert [row.select(read_number(row.t[i])).first()[0] for i in range(len(texts))] == read


def test_only_lines_with_unreadable_values_are_taken_apart(spark):
    """Functions on arrays are not part of the generated code, and took most of the time of the check."""
    good = PLAYER_LINES[0]
    # Invented lines, spoiled on purpose; the last two are equal.
    lines = [good, good[:5] + ("5-10-2", "", None, *good[8:17], "1,2"), good[:4] + ("2", "x", *good[6:]), good[:17] + (" ",), good[:17] + (" ",)]
    found = cleaning.box_score_validation(spark.createDataFrame([r + (LOADED,) for r in lines], BOX_SCORES_SCHEMA))
    bad = [("fg", "5-10-2"), ("fg3", ""), ("ft", None), ("pts", "1,2"), ("pts", " "), ("pts", " ")]
    assert [(r["column_name"], r["value"]) for r in found.collect()] == bad
    filtered = found._jdf.queryExecution().optimizedPlan().toString().partition("Filter ")[2]
    assert filtered.count("pts#") > 1, "the filter looks at the points, not only the table below it"
