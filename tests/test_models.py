"""Quality laws of the learned models on the given tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.functions.columns import seeded_hash
from sessionrec.operators import covisit, features
from sessionrec.sources import tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _mean_cosine(pairs, vectors):
    u = features.unit_vectors(vectors)
    j = pairs.join(u, "aid").join(u.select(F.col("aid").alias("aid_next"), F.col("u").alias("v")), "aid_next")
    return j.agg(F.avg(features.dot("u", "v")).alias("c")).first()["c"]


def test_embeddings_place_co_occurring_items_close(spark, sf):
    vectors = jobs.item_embeddings(spark, sf)
    assert vectors.count() == tables.train_events(spark, sf).select("aid").distinct().count()
    frequent = covisit.next_item_transitions(tables.train_events(spark, sf), 5).filter(
        (F.col("n") >= 3) & (F.col("aid") != F.col("aid_next"))
    ).select("aid", "aid_next")
    items = vectors.select("aid")
    shuffled = items.select(F.col("aid").alias("aid_next"), seeded_hash(7, "aid").alias("h"))
    ordered = items.select("aid", seeded_hash(42, "aid").alias("h"))
    from pyspark.sql import Window
    a = ordered.withColumn("i", F.row_number().over(Window.orderBy("h", "aid")))
    b = shuffled.withColumn("i", F.row_number().over(Window.orderBy("h", "aid_next")))
    random_pairs = a.join(b, "i").select("aid", "aid_next").filter(F.col("aid") != F.col("aid_next"))
    assert _mean_cosine(frequent, vectors) > _mean_cosine(random_pairs, vectors) + 0.1
