"""Jobs that keep state end with the batch result, wherever they are stopped and started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxline import catalog
from boxline.operators import game_features as gf, ingest, seasons
from boxline.plans import incremental, store
from boxline.sources import BOX_SCORES_SCHEMA, GAMES_SCHEMA
from boxline.streaming import box_scores as box_stream, standings
from tests.conftest import data_root, rows_equal
from tests.test_units import GAME_ROWS, LOADED, PLAYER_LINES

LATER = LOADED + dt.timedelta(days=3)


@pytest.fixture(scope="module")
def batches(spark):
    """Two invented batches: two games, then a corrected delivery and a game moved to another season."""
    moved = (1, "2012/2013", *GAME_ROWS[0][2:7], LATER)
    changed = [r[:17] + ("31",) + (LATER,) for r in PLAYER_LINES if r[:2] == (2, "b")]
    unplayed = [PLAYER_LINES[0][:4] + ("DNP",) + (None,) * 13 + (LATER,)]
    box = [spark.createDataFrame(rows, BOX_SCORES_SCHEMA) for rows in ([r + (LOADED,) for r in PLAYER_LINES], changed + unplayed)]
    games = [spark.createDataFrame(rows, GAMES_SCHEMA) for rows in (GAME_ROWS, [moved])]
    return box, games


class Stopped(Exception):
    pass


def run_stopping_everywhere(monkeypatch, job) -> int:
    """Run ``job`` again and again, each time stopped before one more of its writes; return the number of stops."""
    real, stops = store.write_once, 0
    while True:
        left = stops

        def write(spark, path, rows, written=[0]):
            if written[0] == left:
                raise Stopped
            written[0] += 1
            return real(spark, path, rows)

        monkeypatch.setattr(store, "write_once", lambda *a, fail=write: fail(*a))
        try:
            job()
            monkeypatch.setattr(store, "write_once", real)
            return stops
        except Stopped:
            stops += 1


def test_refresh_survives_stops(spark, batches, tmp_path, monkeypatch):
    (box1, box2), (games1, games2) = batches
    box, games = box1.union(box2), games1.union(games2)
    for until in (LOADED, None):
        stops = run_stopping_everywhere(monkeypatch, lambda: incremental.refresh_game_stats(
            spark, box, games, str(tmp_path), until and until.isoformat()))
        assert stops >= 1
    got = incremental.GameStatsStore(spark, str(tmp_path)).read_game_stats().collect()
    want = gf.build_game_stats(ingest.current_box_scores(box), ingest.current_games(games)).collect()
    assert len(want) == 4 - 1
    assert rows_equal(got, want)[0]
    assert incremental.refresh_game_stats(spark, box, games, str(tmp_path)) is None


def test_refresh_starts_with_one_table(spark, batches, tmp_path):
    (box, _), (games, _) = batches
    incremental.refresh_game_stats(spark, box, games.limit(0), str(tmp_path))
    incremental.refresh_game_stats(spark, box, games, str(tmp_path))
    assert incremental.GameStatsStore(spark, str(tmp_path)).read_game_stats().count() == 4


def test_standings_survive_stops_and_season_moves(spark, batches, tmp_path, monkeypatch):
    _, games = batches
    games_dir, standings_dir = str(tmp_path / "games"), str(tmp_path / "standings")
    for number, batch in enumerate(games):
        assert run_stopping_everywhere(monkeypatch, lambda: standings.merge_games_batch(spark, batch, number, games_dir, standings_dir)) == 2
        # A batch that is replayed as a whole changes nothing.
        standings.merge_games_batch(spark, batch, number, games_dir, standings_dir)
    got = standings.read_standings(spark, standings_dir).collect()
    want = seasons.season_standings(gf.game_outcomes(ingest.current_games(games[0].union(games[1])))).collect()
    assert len(want) == 4 and rows_equal(got, want)[0]


def test_batches_are_readable_as_before_and_after_a_rewrite(spark, tmp_path):
    schema = "k int, version int"
    table = store.BatchTable(spark, str(tmp_path / "t"), schema, store.latest_version(["k"]))
    for n in range(9):
        table.add(n, lambda: spark.createDataFrame([(n % 3, n), (None, n)], schema))
    now = sorted([(0, 6), (1, 7), (2, 8), (None, 8)], key=str)
    assert sorted(map(tuple, table.read().collect()), key=str) == now
    assert sorted(map(tuple, table.read(until=1).collect()), key=str) == sorted([(0, 0), (1, 1), (None, 1)], key=str)
    store.rewrite_tables({str(tmp_path / "new"): table})
    new = store.BatchTable(spark, str(tmp_path / "new"), schema, store.latest_version(["k"]))
    assert list(new.batches()) == [8] and sorted(map(tuple, new.rows().collect()), key=str) == now
    with pytest.raises(ValueError):
        store.rewrite_tables({str(tmp_path / "x"): new, str(tmp_path / "y"): store.BatchTable(spark, str(tmp_path / "none"), schema, new.reduce)})


def test_refresh_goes_on_after_a_rewrite(spark, batches, tmp_path):
    (box1, box2), (games1, games2) = batches
    box, games = box1.union(box2), games1.union(games2)
    incremental.refresh_game_stats(spark, box, games, str(tmp_path / "old"), LOADED.isoformat())
    old, new = (incremental.GameStatsStore(spark, str(tmp_path / name)) for name in ("old", "new"))
    names = ("totals", "games", "progress", "stats")
    store.rewrite_tables({getattr(new, name).folder: getattr(old, name) for name in names})
    assert incremental.refresh_game_stats(spark, box, games, str(tmp_path / "new")) == 1
    want = gf.build_game_stats(ingest.current_box_scores(box), ingest.current_games(games)).collect()
    assert rows_equal(new.read_game_stats().collect(), want)[0]


def test_unfinished_attempts_do_not_count(spark, tmp_path):
    path = tmp_path / "step"
    (path / "0-broken").mkdir(parents=True)
    (path / "0-broken" / "part-0.parquet").write_bytes(b"made up: half a file")
    assert store.finished(spark, str(path)) is None
    assert spark.read.parquet(store.write_once(spark, str(path), lambda: spark.range(3))).count() == 3


def test_stream_refuses_a_table_of_another_stream(spark, batches, tmp_path):
    (box, _), _ = batches
    box.write.parquet(str(tmp_path / "source"))
    start = lambda name: box_stream.start_box_score_stream(spark, str(tmp_path / "source"), str(tmp_path / "table"), str(tmp_path / name))
    start("a").awaitTermination()
    start("a").awaitTermination()
    assert box_stream.read_current_box_table(spark, str(tmp_path / "table")).count() == len(PLAYER_LINES)
    with pytest.raises(ValueError):
        start("b")


def windows(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Window [")


def test_delivered_lines_are_sorted_for_their_totals_alone(spark, batches):
    # Lines without a load time belong to no delivery.
    untimed = spark.createDataFrame([(3,) + PLAYER_LINES[0][1:] + (None,)], BOX_SCORES_SCHEMA)
    totals = incremental.delivered_totals(batches[0][0].union(untimed))
    assert windows(totals) == 2
    assert totals._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 2, "each of the two tables is read once"
    assert sorted((r["GAME_ID"], r["TEAM"]) for r in totals.collect()) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]


def test_stream_batches_leave_repeats_to_the_reading(spark, batches, tmp_path):
    table = box_stream.current_box_table(spark, str(tmp_path / "table"))
    box = batches[0][0]
    assert windows(table.reduce_batch(box)) == 1
    for number, rows in enumerate([box.union(box), box]):
        table.add(number, lambda: rows)
    assert sorted(table.read().collect(), key=str) == sorted(box.collect(), key=str)


def test_delivered_totals_of_odd_lines(spark):
    """Invented lines: a played one without a name, and a later delivery in which nobody played."""
    first = PLAYER_LINES[0]
    lines = [first[:2] + (None,) + first[3:] + (LOADED,), (2, *first[1:], LOADED), (2, *first[1:4], None, *first[5:], LATER),
             (None, *first[1:], LOADED), (3, None, *first[2:], LOADED)]
    totals = {r["GAME_ID"]: r.asDict() for r in incremental.delivered_totals(spark.createDataFrame(lines, BOX_SCORES_SCHEMA)).collect()}
    assert totals.keys() == {1, 2}
    assert (totals[1]["points"], totals[1]["Players_counter"], totals[1]["loaded_at"]) == (12.0, 0, LOADED)
    assert totals[2].pop("loaded_at") == LATER
    assert {k for k, v in totals[2].items() if v is not None} == {"GAME_ID", "TEAM"}


def test_new_results_spare_a_look_at_the_box_scores(spark, batches, tmp_path, monkeypatch):
    (box, _), (games, _) = batches
    looked_at, real = [], type(box).isEmpty
    monkeypatch.setattr(type(box), "isEmpty", lambda df: looked_at.append("fg" in df.columns) or real(df))
    incremental.refresh_game_stats(spark, box, games, str(tmp_path))
    assert looked_at == [False]


def test_quality_summary_reads_stored_current_lines(spark):
    """Finding the current lines sorts whole deliveries; the checks share them."""
    assert windows(catalog.quality_summary(spark, f"{data_root()}/sf0.001")) == 0
