"""Sequences for next-item models, models applied to new sessions, and the comparison of feature groups."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.functions.columns import seeded_hash
from sessionrec.operators import metrics, prepare
from sessionrec.plans import features as plan_features
from sessionrec.sources import tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_held_out_sessions_lose_their_last_event_to_the_target(spark, events_of):
    events = events_of([(1, 10, 5, 0), (1, 11, 5, 1), (1, 10, 3, 0), (2, 11, 1, 0), (3, 10, 2, 0), (3, 10, 2, 2)])
    marked = events.withColumn("held_out", F.col("session") != 3)
    sessions = prepare.dense_index(events, "session", "session_idx")
    items = prepare.dense_index(events, "aid", "item_idx")
    index = {r["aid"]: r["item_idx"] for r in items.collect()}
    rows = {r["session"]: r for r in prepare.next_item_sequences(marked, sessions, items).collect()}
    assert (rows[1]["aid_seq"], rows[1]["ts_seq"], rows[1]["type_seq"]) == ([10, 10], [3, 5], [0, 0])
    assert (rows[1]["split"], rows[1]["target_aid"], rows[1]["target_item"]) == ("valid", 11, index[11])
    assert (rows[2]["aid_seq"], rows[2]["item_seq"], rows[2]["target_aid"]) == ([], [], 11)
    assert (rows[3]["split"], rows[3]["item_seq"], rows[3]["target_aid"]) == ("train", [index[10]] * 2, None)
    assert sorted(r["session_idx"] for r in rows.values()) == [0, 1, 2]


def test_sequences_hold_every_warm_event_once(spark, sf):
    rows = jobs.sequence_dataset(spark, sf, n=50)
    warm = prepare.warm_filter(tables.train_events(spark, sf))
    seen = rows.select("session", F.explode(F.arrays_zip("aid_seq", "ts_seq", "type_seq")).alias("e"))
    seen = seen.select("session", F.col("e.aid_seq").alias("aid"), F.col("e.ts_seq").alias("ts"), F.col("e.type_seq").alias("type"))
    assert rows.filter("split = 'valid'").count() == 50
    assert rows.count() == warm.select("session").distinct().count()
    assert seen.count() + 50 == warm.count() and seen.exceptAll(warm).count() == 0


def test_every_feature_belongs_to_one_group():
    names = ["rank_clicks", "knn_action_tfidf", "cos_recent_0", "co_0", "clk_last_cart", "session_n_items",
             "session_hm_mean", "item_wd_3", "emb_31", "in_history"]
    of = {g: plan_features.columns_of_groups(names, (g,)) for g in (*plan_features.GROUP_PREFIXES, "entity")}
    assert sorted(c for columns in of.values() for c in columns) == sorted(names)
    assert of["entity"] == ["session_n_items", "in_history"] and of["session_time"] == ["session_hm_mean"]


def test_models_rank_new_sessions_better_than_a_random_order(spark, sf, tmp_path):
    top = jobs.score_test_sessions(spark, sf, out_dir=str(tmp_path)).cache()
    scores = spark.read.parquet(str(tmp_path / "scores"))
    lists = top.groupBy("session", "type").agg(
        F.count("aid").alias("n"), F.countDistinct("aid").alias("distinct"), F.max("rank").alias("last"))
    assert lists.filter("n != distinct or n != last or n > 20").count() == 0
    assert top.join(scores, ["session", "type", "aid"], "left_anti").count() == 0

    def recall(scored):
        scored = scored.select("session", F.col("type").alias("action"), "aid", "score")
        rows = metrics.out_of_fold_recall(scored, tables.test_labels(spark, sf)).collect()
        return next(r["recall"] for r in rows if r["action"] == "total")

    learned, chance = recall(scores), recall(scores.withColumn("score", seeded_hash(42, "session", "aid").cast("double")))
    print("weighted recall at 20: learned", learned, "random order", chance)
    assert learned > chance + 0.05


def test_feature_sets_have_their_size_and_a_recall(spark, sf):
    rows = {r["feature_set"]: r for r in jobs.feature_group_comparison(spark, sf).collect()}
    print({name: r["recall"] for name, r in rows.items()})
    assert {name: r["n_features"] for name, r in rows.items()} == {
        "sources": 7, "final": 71, "final+time": 139, "final+vectors": 103}
    assert all(0 <= r["recall"] <= 1 for r in rows.values())
