"""Laws of the approximate, encoding and streaming jobs on the given tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.operators import profile
from sessionrec.sources import ingest, tables
from sessionrec.streaming import jobs as streams


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_length_quantiles_within_rank_error(spark, sf):
    lengths = sorted(r["length"] for r in profile.session_lengths(tables.train_events(spark, sf)).collect())
    n = len(lengths)
    got = jobs.session_length_quantiles_approx(spark, sf).orderBy("q").collect()
    prev = 0
    for r in got:
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r["length_q"]]
        assert ranks, "the returned length must occur"
        assert min(ranks) <= target + 0.01 * n and max(ranks) >= target - 0.01 * n
        assert r["length_q"] >= prev
        prev = r["length_q"]


def test_item_reach_within_relative_error(spark, sf):
    est = jobs.item_reach_approx(spark, sf)
    ev = tables.train_events(spark, sf)
    exact = profile.with_scopes(ev).groupBy("aid", "scope").agg(F.countDistinct("session").alias("n"))
    j = est.join(exact, ["aid", "scope"]).select((F.abs(F.col("est_sessions") - F.col("n")) / F.col("n")).alias("e"))
    errs = [r["e"] for r in j.collect()]
    assert len(errs) == est.count() == exact.count()
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_encode_ids_is_a_bijection(spark, sf):
    enc = jobs.encode_ids(spark, sf)
    s = enc.select("session", "session_idx").distinct()
    i = enc.select("aid", "item_idx").distinct()
    assert s.count() == s.select("session").distinct().count() == s.select("session_idx").distinct().count()
    assert i.count() == i.select("aid").distinct().count() == i.select("item_idx").distinct().count()
    n_items = i.count()
    assert i.agg(F.min("item_idx"), F.max("item_idx")).first() == (0, n_items - 1)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, sf, tmp_path):
    raw = tables.test_sessions(spark, sf)
    src = tmp_path / "lines"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    # Lines arrive in three files; one file repeats lines of an earlier one.
    for n, part in enumerate(parts[:2]):
        part.write.mode("overwrite").parquet(str(src / f"part{n}"))
    source = str(src / "part*")
    sink, ck = str(tmp_path / "events"), str(tmp_path / "checkpoint")
    streams.ingest_sessions_stream(spark, source, sink, ck)
    parts[2].unionByName(parts[0].limit(5)).write.mode("overwrite").parquet(str(src / "part2"))
    got = streams.ingest_sessions_stream(spark, source, sink, ck)
    expected = ingest.flatten_sessions(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_popular_stream_equals_batch(spark, sf, tmp_path):
    ev = tables.train_events(spark, sf, unique=False)
    src = tmp_path / "log"
    halves = ev.randomSplit([1.0, 1.0], seed=3)
    halves[0].write.parquet(str(src / "a"))
    sink, ck = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    streams.popular_items_stream(spark, str(src / "*"), sink, ck)
    halves[1].write.parquet(str(src / "b"))
    got = streams.popular_items_stream(spark, str(src / "*"), sink, ck)
    batch = streams.current_top_items(spark, _batch_counts(spark, ev, tmp_path), 20)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _batch_counts(spark, ev, tmp_path):
    path = str(tmp_path / "batch_counts")
    streams.daily_counts_stream(ev).write.parquet(path)
    return path
