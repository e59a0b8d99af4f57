"""Operators on small hand-built tables: worked values, edge cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionrec.operators import candidates as cand
from sessionrec.operators import covisit, features, knn, metrics, prepare, recommend, weights
from sessionrec.sources import ingest, submissions

DAY = 86_400_000

# Session 1 clicks 10 and 20, carts 20, and orders 30 a day later; session 2
# clicks 10 and carts 20; session 3 clicks 30 once.
WORKED = [
    (1, 10, 0, 0), (1, 20, 1000, 0), (1, 20, 2000, 1), (1, 30, 90_000_000, 2),
    (2, 10, 0, 0), (2, 20, 5000, 1),
    (3, 30, 0, 0),
]


def as_map(df, key_cols, val_col):
    return {tuple(r[c] for c in key_cols): r[val_col] for r in df.collect()}


def test_carts_orders_worked_example(events_of):
    got = as_map(covisit.covisit_carts_orders(events_of(WORKED)), ["aid", "aid_right"], "weight")
    assert got == {(10, 20): 18.5, (20, 10): 1.0, (10, 30): 0.5, (20, 30): 0.5}


def test_weights_and_history_worked_example(events_of):
    ev = events_of(WORKED)
    w1 = as_map(weights.weights_action(ev), ["session", "aid"], "weight")
    w2 = as_map(weights.weights_recency(ev), ["session", "aid"], "weight")
    hist = features.session_item_history(ev).collect()
    assert w1 == {(1, 10): 10, (1, 20): 40, (1, 30): 60, (2, 10): 10, (2, 20): 30, (3, 30): 10}
    expected_w2 = {(1, 10): 0.071773, (1, 20): 2.193022, (1, 30): 6.0, (2, 10): 0.071773, (2, 20): 3.0,
                   (3, 30): 1.0}
    for k, v in expected_w2.items():
        assert w2[k] == pytest.approx(v, abs=1e-6)
    h = {(r["session"], r["aid"]): (r["hist_recency"], r["hist_type_weighted"]) for r in hist}
    assert h[(1, 20)] == pytest.approx((0.944013, 0.423592), abs=1e-6)
    assert h[(1, 30)] == pytest.approx((1.0, 0.333333), abs=1e-6)
    assert h[(2, 20)] == pytest.approx((1.0, 0.166667), abs=1e-6)
    assert h[(3, 30)] == pytest.approx((1.0, 1.0), abs=1e-6)


def test_weighted_recall_worked_example(spark, events_of):
    ev = events_of(WORKED)
    hist = recommend.recommend_history(ev)
    lists = hist.groupBy("session").agg(F.array_sort(F.collect_list(F.struct("rank", "aid"))).alias("l")) \
        .select("session", F.transform("l", lambda x: x["aid"]).alias("items"))
    pred = lists.select("session", F.explode(F.array(*[F.lit(t) for t in ("clicks", "carts", "orders")]))
                        .alias("type"), "items")
    labels = spark.createDataFrame(
        [(1, "clicks", [20]), (1, "carts", [20, 40]), (1, "orders", [30]), (2, "clicks", [30]),
         (2, "orders", [20, 40]), (9, "orders", [10])],
        "session bigint, type string, ground_truth array<bigint>",
    )
    sessions = ev.select("session").distinct()
    hits = metrics.session_hits(pred, labels, sessions, 20)
    r = {row["type"]: row["recall"] for row in metrics.recall_by_type(hits).collect()}
    assert r["clicks"] == pytest.approx(0.5)
    assert r["carts"] == pytest.approx(0.5)
    assert r["orders"] == pytest.approx(2 / 3)
    assert r["total"] == pytest.approx(0.6)


def test_covisit_cap_keeps_30_latest_and_window_is_strict(events_of):
    # 31 clicks of distinct items one second apart: the first (aid 100) falls outside the cap.
    rows = [(1, 100 + i, i * 1000, 0) for i in range(31)]
    # Session 2: two events exactly 24 h apart never pair; 23:59:59.999 apart they do.
    rows += [(2, 1, 0, 0), (2, 2, DAY, 0), (3, 1, 0, 0), (3, 2, DAY - 1, 0)]
    w = as_map(covisit.covisit_clicks(events_of(rows), time_range=(0, 1)), ["aid", "aid_right"], "weight")
    assert not any(100 in k for k in w)
    assert (101, 130) in w and (130, 101) in w
    assert (2, 1) in w and (1, 2) in w
    pairs_s2 = covisit.session_pairs(covisit.latest_events(events_of(rows[31:33])), DAY).collect()
    assert [(r["aid"], r["aid_right"]) for r in pairs_s2] == [(1, 2)]


def test_buy2buy_cart_and_order_vote_twice(events_of):
    rows = [(1, 5, 0, 1), (1, 6, 10, 1), (1, 6, 20, 2)]
    w = as_map(covisit.covisit_buy2buy(events_of(rows)), ["aid", "aid_right"], "weight")
    assert w[(5, 6)] == 2.0
    assert w[(6, 5)] == 1.0


def test_latest_type_votes_by_latest_right_event(events_of):
    rows = [(1, 5, 0, 0), (1, 6, 10, 0), (1, 6, 20, 2)]
    w = as_map(covisit.covisit_latest_type(events_of(rows)), ["aid", "aid_right"], "weight")
    assert w[(5, 6)] == 6.0


def test_top_neighbors_tie_break_by_smaller_item(spark):
    edges = spark.createDataFrame([(1, 9, 1.0), (1, 3, 1.0), (1, 7, 2.0)], "aid bigint, aid_right bigint, weight double")
    top = covisit.top_neighbors(edges, 2).orderBy("rank").collect()
    assert [(r["aid_right"], r["rank"]) for r in top] == [(7, 1), (3, 2)]


def test_item_knn_includes_itself_and_is_cosine(spark):
    w = spark.createDataFrame([(1, 10, 1.0), (1, 20, 1.0), (2, 10, 1.0), (2, 30, 2.0)],
                              "session bigint, aid bigint, weight double")
    nb = as_map(knn.item_knn_cosine(w, 10), ["aid", "aid_right"], "sim")
    assert nb[(10, 10)] == pytest.approx(1.0)
    assert nb[(10, 20)] == pytest.approx(1 / 2 ** 0.5)
    assert (20, 30) not in nb


def _rule_inputs(spark):
    lists = spark.createDataFrame(
        [(1, 7, 1.0, 1), (1, 8, 0.5, 2), (2, 8, 1.0, 1), (2, 9, 0.5, 2)],
        "aid bigint, aid_right bigint, weight double, rank int",
    )
    popular = spark.createDataFrame([(0, 1, 50), (0, 2, 51), (0, 3, 7)], "type int, rank int, aid bigint")
    return lists.withColumn("matrix", F.lit("clicks")), popular


def test_click_rules_short_session_history_votes_then_popular(spark, events_of):
    lists, popular = _rule_inputs(spark)
    ev = events_of([(1, 1, 0, 0), (1, 2, 10, 0)])
    got = recommend.rule_recommend(ev, lists, popular, {"clicks": recommend.RULES["clicks"]}, 6).orderBy("rank").collect()
    # History latest first, then 8 (two votes) before 7 and 9 (one each, 7 by seed order), then popular 50.
    assert [r["aid"] for r in got] == [2, 1, 8, 9, 7, 50]


def test_click_rules_long_session_weighs_history(spark, events_of):
    lists, popular = _rule_inputs(spark)
    ev = events_of([(1, 1, 0, 0), (1, 2, 10, 1), (1, 3, 20, 0)])
    got = recommend.rule_recommend(ev, lists, popular, {"clicks": recommend.RULES["clicks"]}, 3).orderBy("rank").collect()
    # The cart of 2 weighs 9, so 2 leads; 3 is later than 1.
    assert [r["aid"] for r in got] == [2, 3, 1]


def test_ingest_cleans_types_and_quarantines(spark):
    raw = spark.createDataFrame(
        [
            (1, [(10, 5, " Clicks"), (10, 5, "clicks"), (11, 6, "orders "), (12, 7, "view"), (None, 8, "carts")]),
            (1, [(10, 5, " Clicks"), (10, 5, "clicks"), (11, 6, "orders "), (12, 7, "view"), (None, 8, "carts")]),
            (2, []),
            (3, None),
            (4, [(13, 9, None)]),
        ],
        ingest.RAW_SESSION_SCHEMA,
    )
    kept = sorted(tuple(r) for r in ingest.flatten_sessions(raw).collect())
    assert kept == [(1, 10, 5, 0), (1, 11, 6, 2)]
    reasons = sorted(r["reason"] for r in ingest.quarantined_events(raw).collect())
    assert reasons == ["null aid", "null type", "unknown type: view"]


def test_read_submission_tolerates_dirty_rows(spark):
    # Made-up submission rows with the kinds of damage stored files show.
    rows = spark.createDataFrame(
        [
            ("rules_v1", " 7_CLICKS", "5  6 nan 7 "),
            ("rules_v1", "7_clicks", "5 6 7"),
            ("rules_v1", "8_carts", ""),
            ("rules_v1", "x_orders", "1"),
            ("rules_v1", "9_views", "1"),
        ],
        "source string, session_type string, labels string",
    )
    got = sorted(tuple(r) for r in submissions.read_submission(rows).collect())
    assert got == [("rules_v1", 7, "clicks", 1, 5), ("rules_v1", 7, "clicks", 2, 6), ("rules_v1", 7, "clicks", 3, 7)]
    rej = sorted((r["reason"], r["token"]) for r in submissions.rejected(rows).collect())
    assert ("not an integer", "nan") in rej
    assert sum(1 for r in rej if r[0] == "bad session_type") == 2


def test_sample_negatives_keeps_quota_and_all_positives(spark):
    rows = [(1, "carts", a, 1 if a < 2 else 0) for a in range(10)] + [(2, "carts", 5, 0)]
    lab = spark.createDataFrame(rows, "session bigint, type string, aid bigint, target int")
    got = cand.sample_negatives(lab, 3, 42).collect()
    s1 = [r for r in got if r["session"] == 1]
    assert sum(r["target"] for r in s1) == 2
    assert sum(1 - r["target"] for r in s1) == 6
    assert not [r for r in got if r["session"] == 2]


def test_truncation_cut_matches_the_seeded_hash(events_of):
    ev = events_of([(5, a, a, 0) for a in range(7)])
    rows = prepare.truncate_sessions(ev, 42).collect()
    cuts = {r["cut"] for r in rows}
    assert len(cuts) == 1
    assert 1 <= cuts.pop() <= 7
    assert all(r["is_input"] == (r["pos"] < r["cut"]) for r in rows)


def test_results_do_not_depend_on_partitioning(events_of):
    rows = [(s, (s * 7 + i) % 13, i * 1000 + s, i % 3) for s in range(1, 40) for i in range(s % 9 + 1)]
    a = events_of(rows)
    b = events_of(list(reversed(rows))).repartition(7)
    fa = sorted(tuple(r) for r in covisit.covisit_carts_orders(a).collect())
    fb = sorted(tuple(r) for r in covisit.covisit_carts_orders(b).collect())
    assert fa == fb
