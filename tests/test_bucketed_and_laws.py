"""The bucketed event table, and laws that learned models keep."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.operators import candidates, features, profile, weights
from sessionrec.sources import ingest, tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_work_by_session_on_bucketed_events_needs_no_shuffle(spark, sf):
    stored, events = jobs.bucketed_events(spark, sf, buckets=4), tables.train_events(spark, sf)
    assert stored.exceptAll(events).count() == 0 and stored.count() == events.count()
    for operator in (profile.session_profile, features.session_action_features, weights.weights_recency):
        result = operator(stored)
        assert "Exchange" not in _plan(result), operator.__name__
        assert "Exchange" in _plan(operator(events)), operator.__name__
        assert result.count() == operator(events).count()


def test_factors_recommend_better_than_popularity(spark, sf, tmp_path):
    lists = jobs.recommend_als(spark, sf, out_dir=str(tmp_path))
    sessions = ingest.flatten_sessions(tables.test_sessions(spark, sf)).select("session").distinct().cache()
    assert lists.groupBy("session").agg(F.count("*").alias("n"), F.max("rank").alias("last")).filter("n = 100 and last = 100").count() \
        == sessions.count()
    popular = jobs.popular_items(spark, sf, 20).filter("scope = 'all'").select("rank", "aid")
    both = lists.filter("rank <= 20").select(F.lit("als").alias("method"), "session", "rank", "aid").unionByName(
        sessions.crossJoin(popular).withColumn("method", F.lit("popular")))
    # Of all labelled items of these sessions, clicked, carted or ordered, the share that a list of 20 holds.
    labels = candidates.label_items(tables.test_labels(spark, sf)).join(sessions, "session", "left_semi")
    found = labels.join(both, ["session", "aid"]).groupBy("type", "method").count().collect()
    hits = {m: {r["type"]: r["count"] for r in found if r["method"] == m} for m in ("als", "popular")}
    print("labels:", labels.count(), "hits:", hits)
    assert sum(hits["als"].values()) > sum(hits["popular"].values())
