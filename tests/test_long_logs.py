"""Long event logs are dealt to tasks by their rows, and streams take many small files at once."""

from __future__ import annotations

import pytest

from sessionrec.sources import tables
from sessionrec.streaming import jobs as streams

EVENTS = "session long, aid long, ts long, type int"


def test_a_long_log_gets_parts_by_its_rows(spark, tmp_path, monkeypatch):
    rows = [(s, s % 7, t, 0) for s in range(300) for t in range(3)]
    path = str(tmp_path / "a log" / "train_events.parquet")
    spark.createDataFrame(rows + rows[:50], EVENTS).repartition(3).write.parquet(path)
    monkeypatch.setattr(tables, "TASK_EVENTS", 10)
    log = tables.train_events(spark, str(tmp_path / "a log"))
    assert log.rdd.getNumPartitions() >= 95
    assert sorted(map(tuple, log.collect())) == rows
    both = tables.unique_events(log.unionByName(spark.createDataFrame([(1, 1, 0, 0), (999, 1, 0, 0)], EVENTS)))
    assert both.rdd.getNumPartitions() >= 95
    assert sorted(map(tuple, both.collect())) == [*rows, (999, 1, 0, 0)]


def test_parts_hold_as_many_events_whatever_the_number_of_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_EVENTS", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        for sessions in (200, 400):
            folder = tmp_path / str(sessions)
            spark.createDataFrame([(s, s % 7, t, 0) for s in range(sessions) for t in range(3)], EVENTS).write.parquet(
                str(folder / "train_events.parquet"))
            log = tables.train_events(spark, str(folder))
            assert log.rdd.getNumPartitions() == sessions * 3 // 10
            assert log.count() == sessions * 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def settings_kept(spark):
    before = spark.conf.get(streams.STATE_STORE)
    yield
    assert spark.conf.get(streams.STATE_STORE) == before


def _files(spark, folder, rows, schema):
    for number, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(folder / f"part{number}"))
    return str(folder / "part*")


def _batches(folder):
    return len(list(folder.glob("batch_id=*")))


def test_small_event_files_are_counted_in_one_batch(spark, tmp_path, settings_kept):
    source = _files(spark, tmp_path / "in", [(1, 5, 0, 0), (2, 5, 1, 1), (1, 5, 0, 0), (3, 6, 2, 0)], EVENTS)
    top = streams.popular_items_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [(r["aid"], r["n_events"]) for r in top.filter("scope = 'all'").orderBy("rank").collect()] == [(5, 2), (6, 1)]
    assert _batches(tmp_path / "out") == 1


def test_small_session_files_are_ingested_in_one_batch(spark, tmp_path, settings_kept):
    rows = [(s, [(7, 10 * s, "clicks")]) for s in (1, 2, 1)]
    source = _files(spark, tmp_path / "in", rows, streams.RAW_SESSION_SCHEMA)
    kept = streams.ingest_sessions_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, kept.collect())) == [(1, 7, 10, 0), (2, 7, 20, 0)]
    assert _batches(tmp_path / "out") == 1


def test_small_line_files_make_lists_in_one_batch(spark, tmp_path, settings_kept):
    rows = [(n, '{"session": 5, "events": [{"aid": %d, "ts": %d, "type": "clicks"}]}' % (n, n)) for n in (1, 2, 3)]
    neighbors = spark.createDataFrame([("clicks", 1, 7, 1)], "matrix string, aid long, aid_right long, rank int")
    popular = spark.createDataFrame([(0, 9, 1)], "type int, aid long, rank int")
    lists = streams.live_recommendations(spark, _files(spark, tmp_path / "in", rows, streams.LINE_SCHEMA), neighbors, popular,
                                         str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [r["aid"] for r in lists.filter("type = 'clicks'").orderBy("rank").collect()] == [3, 2, 1, 7, 9]
    assert _batches(tmp_path / "out" / "lists") == 1
