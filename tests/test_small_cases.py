"""Cases on rows made for the test where a wrong step would show."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.functions.columns import type_code
from sessionrec.operators import features, knn, metrics, profile, recommend


def test_type_names_lose_all_white_space_around_them(spark):
    names = spark.createDataFrame([("clicks\t",), ("\ncarts",), (" Orders\r\n",), ("view",), (None,)], "name string")
    assert [r[0] for r in names.select(type_code("name")).collect()] == [0, 1, 2, None, None]


def test_candidates_that_no_source_lists_get_the_missing_value(spark):
    ranks = spark.createDataFrame([(1, 10, 3)], "session long, aid long, rank_clicks int")
    scores = {"knn": spark.createDataFrame([(1, 11, 0.5)], "session long, aid long, score double")}
    cands = spark.createDataFrame([(1, 10), (1, 12)], "session long, aid long")
    rows = {r["aid"]: (r["rank_clicks"], r["knn"])
            for r in features.source_score_features(ranks, scores, cands).collect()}
    assert rows == {10: (3, 999.0), 12: (999, 999.0)}


def test_log_loss_uses_unrounded_probabilities(spark):
    scores = spark.createDataFrame([(1, "clicks", 5, 1e-12)], "session long, action string, aid long, scores_fold0 double")
    labels = spark.createDataFrame([(1, "clicks", [5])], "session long, type string, ground_truth array<long>")
    scored = metrics.scored_candidates(scores, labels, folds=1, rounded=False)
    assert metrics.classifier_metrics(scored).first()["logloss"] == pytest.approx(-math.log(1e-12))


def test_small_reach_is_counted_exactly_and_large_reach_closely(spark):
    events = spark.range(20_000).select(
        F.col("id").alias("session"), F.when(F.col("id") < 7, 1).otherwise(2).cast("long").alias("aid"), F.lit(0).alias("type"))
    reach = {(r["aid"], r["scope"]): r["est_sessions"] for r in profile.item_reach_approx(events.union(events)).collect()}
    small, large = ([v for (aid, _), v in reach.items() if aid == k] for k in (1, 2))
    assert all(round(v) == 7 for v in small)
    assert all(abs(v / 19_993 - 1) < 0.04 for v in large)


def test_feature_groups_can_be_chosen(spark, data_root):
    chosen = jobs.assemble_features(spark, f"{data_root}/sf0.001", groups=("embedding_anchors", "session_time", "item_time"))
    keys = {"session", "type", "aid", "target"}
    assert len(chosen.columns) == len(set(chosen.columns)) == len(keys) + 8 + 34 + 34
    assert chosen.count() == jobs.label_candidates(spark, f"{data_root}/sf0.001").count()
    with pytest.raises(ValueError, match="unknown feature groups"):
        jobs.assemble_features(spark, f"{data_root}/sf0.001", groups=("weather",))


def test_methods_are_compared_by_weighted_recall(spark):
    lists = spark.createDataFrame(
        [("a", "clicks", 1, 1, 5), ("a", "clicks", 1, 2, 5), ("a", "orders", 1, 1, 7), ("b", "clicks", 1, 3, 6)],
        "method string, type string, session long, rank int, aid long")
    labels = spark.createDataFrame([(1, "clicks", [5, 6]), (1, "orders", [7])], "session long, type string, ground_truth array<long>")
    got = {(r["method"], r["type"]): r["recall"] for r in metrics.compare_recall(lists, labels, ["a", "b"], 2).collect()}
    assert got == pytest.approx({("a", "clicks"): 0.5, ("a", "carts"): 0, ("a", "orders"): 1, ("a", "total"): 0.65,
                                 ("b", "clicks"): 0, ("b", "carts"): 0, ("b", "orders"): 0, ("b", "total"): 0})


def test_a_long_session_is_paired_in_blocks_with_the_same_sums(spark):
    rng = random.Random(2)
    rows = [(s, a, rng.random(), rng.random()) for s, n in ((1, 90), (2, 7), (3, 1), (4, 31)) for a in rng.sample(range(100), n)]
    y = spark.createDataFrame(rows, "session long, aid long, x double, z double")
    expected = {}
    for s, a, x, z in rows:
        for t, b, v, w in rows:
            if s == t and a <= b:
                u, q = expected.get((a, b), (0, 0))
                expected[a, b] = u + x * v, q + z * w
    for block in (8, 1000):
        found = {(r["aid"], r["aid_right"]): (r["x"], r["z"]) for r in knn.summed_products(y, ["x", "z"], block).collect()}
        assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_jobs_on_tables_without_rows(spark, tmp_path):
    schemas = {
        "train_events": "session long, aid long, ts long, type int",
        "test_sessions": "session long, events array<struct<aid: long, ts: long, type: string>>",
        "test_labels": "session long, type string, ground_truth array<long>",
        "submission_rows": "source string, session_type string, labels string",
        "session_lines": "line_id long, line string",
        "submission_lines": "line_id long, source string, line string",
        "item_vectors": "aid long, vector array<float>",
        "session_factors": "session long, vector array<float>",
        "ranker_scores": "session long, action string, aid long, " + ", ".join(f"scores_fold{i} double" for i in range(5)),
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.ingest_sessions, jobs.ingest_session_lines, jobs.canonical_events, jobs.ingest_sessions_stream,
                jobs.session_profile, jobs.item_profile, jobs.popular_items, jobs.warm_filter, jobs.weights_recency,
                jobs.covisit_clicks, jobs.covisit_carts_orders, jobs.top_neighbors, jobs.recommend_clicks, jobs.recommend_carts,
                jobs.recommend_orders, jobs.item_knn_cosine, jobs.recommend_from_factors, jobs.classifier_metrics,
                jobs.read_submission, jobs.import_submission_files):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_cart_and_order_rules_by_hand(spark):
    neighbors = spark.createDataFrame([
        ("clicks", 1, 10, 1), ("clicks", 1, 11, 2), ("clicks", 2, 10, 1),
        ("carts_orders", 2, 11, 1), ("carts_orders", 2, 12, 2), ("carts_orders", 3, 10, 1),
        ("buy2buy", 3, 20, 1), ("buy2buy", 1, 21, 1),  # item 1 was only clicked, so it seeds no buy2buy vote
        ("carts_orders", 6, 4, 1), ("carts_orders", 5, 4, 1), ("buy2buy", 6, 4, 1), ("buy2buy", 5, 4, 1),
    ], "matrix string, aid long, aid_right long, rank int")
    popular = spark.createDataFrame([(1, 1, 2), (1, 2, 30), (2, 1, 40)], "type int, rank int, aid long")
    rules = {name: recommend.RULES[name] for name in ("carts", "orders")}

    def lists(rows, k):
        found = recommend.rule_recommend(spark.createDataFrame(
            [(1, aid, at, kind) for at, (aid, kind) in enumerate(rows)], "session long, aid long, ts long, type int"),
            neighbors, popular, rules, k).orderBy("list", "rank").collect()
        return {name: [r["aid"] for r in found if r["list"] == name] for name in rules}

    short = [(1, 0), (2, 1), (3, 2)]
    assert lists(short, 5) == {"carts": [3, 2, 1, 10, 11], "orders": [3, 2, 1, 10, 11]}
    assert lists(short, 8) == {"carts": [3, 2, 1, 10, 11, 12, 30], "orders": [3, 2, 1, 10, 11, 12, 20, 40]}
    # Weights 0.21, 0.34 and 9; the carts rule adds 0.1 to item 4 for both clicked and carted seeds, the orders rule once.
    assert lists([(4, 0), (5, 0), (6, 1)], 3) == {"carts": [6, 4, 5], "orders": [6, 5, 4]}


def test_percentiles_by_nearest_rank_over_several_ranges(spark):
    rng = random.Random(5)
    groups = {"many": [rng.random() for _ in range(3000)], "ties": [float(i % 3) for i in range(40)], "one": [4.0],
              "twenty": [float(i) for i in range(20)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = profile.ordered_counts(rows, ["g"], "v")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert counts.filter("g = 'many'").select("part").distinct().count() > 1
    for percent in (5, 50, 95, 100):
        got = {r["g"]: r["v"] for r in profile.nearest_rank(counts, ["g"], "v", percent / 100).collect()}
        assert got == {g: sorted(v)[-(-percent * len(v) // 100) - 1] for g, v in groups.items()}
    assert sorted(r["n"] for r in counts.filter("g = 'ties'").collect()) == [13, 13, 14]
