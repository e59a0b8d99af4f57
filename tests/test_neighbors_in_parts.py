"""Neighbours of a session's items are added up in parts of equal work, and all weightings of item kNN at once."""

from __future__ import annotations

import pytest

from sessionrec.operators import knn, recommend
from sessionrec.plans import features as plan_features

EVENTS = [(s, (s * 7 + t * (1 + s % 3)) % 11, 1000 * t, t % 3) for s in range(40) for t in range(4)]


def _rule_lists(spark, events):
    neighbors = spark.createDataFrame(
        [(m, a, (a + d) % 11, d) for m in ("clicks", "carts_orders", "buy2buy") for a in range(11) for d in (1, 2, 3)],
        "matrix string, aid long, aid_right long, rank int")
    return recommend.rule_recommend(events, neighbors, recommend.popular_by_type(events, 3), recommend.RULES, 6)


def test_rule_lists_of_many_sessions_come_in_parts_by_their_items(spark, events_of, monkeypatch):
    events = events_of(EVENTS)
    whole = sorted(map(tuple, _rule_lists(spark, events).collect()))
    monkeypatch.setattr(recommend, "TASK_ITEMS", 2)
    lists = _rule_lists(spark, events)
    assert lists.rdd.getNumPartitions() >= 50
    assert sorted(map(tuple, lists.collect())) == whole
    assert "SortAggregate" not in lists._jdf.queryExecution().toString()


@pytest.mark.parametrize("k", [2, 100])
def test_scores_of_all_weightings_equal_those_of_each_alone(events_of, k):
    log, events = events_of(EVENTS), events_of(EVENTS[:30])
    together = plan_features.knn_candidate_scores(log, events, k).collect()
    for run, (weigh, tfidf, neighbors) in plan_features.KNN_RUNS.items():
        alone = knn.knn_scores(weigh(events), knn.item_knn(weigh(log), neighbors, tfidf), k).collect()
        found = {(r["session"], r["aid"]): r[run] for r in together if r[run] is not None}
        assert found == pytest.approx({(r["session"], r["aid"]): r["score"] for r in alone}, abs=1e-8)


def test_only_the_items_asked_for_get_neighbours(spark):
    weights = spark.createDataFrame([(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (2, 3, 1.0)], "session long, aid long, weight double")
    asked = spark.createDataFrame([(1,), (1,)], "aid long")
    found = knn.item_knn_cosine(weights, 10, asked).collect()
    assert sorted((r["aid"], r["aid_right"], r["rank"]) for r in found) == [(1, 1, 1), (1, 2, 2)]


def test_a_weighting_may_be_called_like_its_weight_column(spark):
    weights = spark.createDataFrame([(1, 5, 2.0)], "session long, aid long, action double")
    neighbors = spark.createDataFrame([(5, 6, 0.5)], "aid long, aid_right long, action double")
    assert [tuple(r) for r in knn.knn_scores_multi(weights, neighbors, {"action": "action"}, 10).collect()] == [(1, 6, 1.0)]
