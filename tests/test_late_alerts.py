"""Overdue box scores: any split into batches, restarts included, gives the alerts of the whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxline.sources import read_input
from boxline.streaming import late_alerts
from boxline.streaming.late_alerts import AlertTables, read_alerts, start_alert_stream
from tests.conftest import data_root, rows_equal


@pytest.mark.parametrize("cuts", [[], [0.2, 0.21, 0.7], [0.5]])
def test_alerts_do_not_depend_on_the_batches(spark, duck_for, tmp_path, cuts):
    path = os.path.join(data_root(), "odd")
    games, box = (read_input(spark, path, name) for name in ("games", "box_scores"))
    micros = F.unix_micros("loaded_at")
    quantiles = [games.select(micros.alias("t")).approxQuantile("t", [c], 0.001)[0] for c in cuts]
    bounds = [-1e18, *quantiles, 1e18]
    for step, (low, high) in enumerate(zip(bounds, bounds[1:])):
        # The box scores run half a step behind, as one table may be delivered before the other.
        behind = [b if abs(b) > 1e17 else b - 4e11 for b in (low, high)]
        games.where((micros > low) & (micros <= high)).write.mode("append").parquet(f"{tmp_path}/games")
        box.where((micros > behind[0]) & (micros <= behind[1])).write.mode("append").parquet(f"{tmp_path}/box")
        start_alert_stream(spark, f"{tmp_path}/games", f"{tmp_path}/box", f"{tmp_path}/alerts", f"{tmp_path}/progress").awaitTermination()
    expected = duck_for(path).execute(late_alerts.LATE_BOX_SCORE_ALERT_SQL).fetchall()
    got = read_alerts(spark, str(tmp_path / "alerts")).collect()
    assert len(expected) > 0
    ok, message = rows_equal(got, expected)
    assert ok, message


def test_corrections_and_late_arrivals_raise_nothing_again(spark, tmp_path):
    """Made-up results: one arrives twice, one box score comes a minute late, one just in time."""
    game = lambda i, at, score=90: (i, "s", None, "a", "b", score, 80, at)
    line = lambda i, team, at: (i, team, at)
    tables = AlertTables(spark, str(tmp_path / "t"))
    batches = [
        ([game(1, "2012-01-01 10:00"), game(2, "2012-01-01 11:00"), game(3, "2012-01-01 11:00", None)], [line(1, "a", "2012-01-01 09:00")]),
        ([game(1, "2012-01-02 10:30", 95)], [line(1, "b", "2012-01-02 10:01"), line(2, "a", "2012-01-02 11:00")]),
        ([game(2, "2012-01-04 00:00", 70), game(1, "2012-01-04 00:00", 70)], []),
        ([], [line(2, "b", "2012-01-04 00:00")]),
        ([game(9, "2012-01-09 00:00")], [line(9, "a", "2012-01-09 00:00")]),
    ]
    raised = []
    for number, (games, lines) in enumerate(batches):
        games = spark.createDataFrame(games, "game_id long, play_season string, game_date date, home_team string, visit_team string, "
                                             "home_team_score long, visit_team_score long, loaded_at string")
        lines = spark.createDataFrame(lines, "game_id long, team string, loaded_at string")
        to_time = lambda rows: rows.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        for _ in range(2):  # a batch that is replayed changes nothing
            tables.add(number, to_time(games), to_time(lines))
        raised.append(sorted((r["game_id"], r["team"]) for r in read_alerts(spark, tables.folder).collect()))
    assert raised == [[], [(1, "b")], [(1, "b")], [(1, "b"), (2, "b")], [(1, "b"), (2, "b")]]
