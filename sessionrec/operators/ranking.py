"""From scores to lists: fold averaging, top-k, fallback overlays and vote ensembles.

Lists are bounded (k items per session and type), so building one per key with
``collect_list`` stays small; everything else is aggregates and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import clean_name, int_tokens, round9, top_k_per_group
from sessionrec.operators.metrics import mean_fold_score


def fold_ensemble_scores(scores: DataFrame, folds: int = 5) -> DataFrame:
    """Mean of the non-null fold scores of every candidate, with how many there were."""
    return mean_fold_score(scores, folds).select("session", "action", "aid", "n_folds", "score")


def rank_top_k(scored: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` candidates per session and action by score desc, aid asc."""
    top = top_k_per_group(scored, ["session", "action"], [F.col("score").desc(), F.col("aid")], k)
    return top.select("session", "action", F.col("rank").cast("int"), "aid", "score")


def normalized_lists(rows: DataFrame, max_items: int | None = None) -> DataFrame:
    """``source, session_type, items``: key trimmed and lower-cased, integer tokens in order.

    Exact repeated rows count once; several rows of one key keep one list.
    """
    items = int_tokens(F.coalesce(F.col("labels"), F.lit("")))
    if max_items is not None:
        items = F.slice(items, 1, max_items)
    return (
        rows.dropDuplicates()
        .select("source", clean_name("session_type").alias("session_type"), items.alias("items"))
        .groupBy("source", "session_type")
        .agg(F.max("items").alias("items"))
    )


def overlay_fallback(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Per base ``session_type``: the overlay's whole list where it has a row (even empty),
    else the base list. Inputs are ``session_type, items``."""
    o = overlay.select("session_type", F.col("items").alias("o_items"), F.lit(True).alias("_has"))
    j = base.join(o, "session_type", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    items = F.when(has, F.col("o_items")).otherwise(F.col("items"))
    return j.select(
        "session_type",
        F.array_join(F.transform(items, lambda x: x.cast("string")), " ").alias("labels"),
        has.alias("from_overlay"),
    )


def vote_ensemble(lists: DataFrame, weights: dict[str, float], k: int = 20, default_weight: float = 1.0) -> DataFrame:
    """Weighted votes per item over sources, ignoring position; top ``k`` per key, ties smaller aid.

    ``lists`` is ``source, session_type, items``. Each source votes once per distinct item.
    """
    w = F.lit(default_weight)
    for src, wt in weights.items():
        w = F.when(F.col("source") == src, F.lit(float(wt))).otherwise(w)
    votes = (
        lists.select("source", "session_type", F.explode("items").alias("aid"))
        .distinct()
        .withColumn("w", w)
        .groupBy("session_type", "aid")
        .agg(F.sum("w").alias("votes"))
    )
    top = top_k_per_group(votes, "session_type", [F.col("votes").desc(), F.col("aid")], k)
    return top.groupBy("session_type").agg(
        F.array_sort(F.collect_list(F.struct("rank", "aid"))).alias("l")
    ).select(
        "session_type", F.array_join(F.transform("l", lambda x: x["aid"].cast("string")), " ").alias("labels")
    )


def serve_lists(reranked: DataFrame, base_lists: DataFrame, k: int = 20) -> DataFrame:
    """Per base ``session_type``: the top-k reranked list of that session and type if any, else
    the base list (first k), ids space-joined.

    ``reranked`` is ``session, action, rank, aid``; ``base_lists`` is ``session_type, items``.
    """
    rr = reranked.filter(F.col("rank") <= k).groupBy("session", "action").agg(
        F.array_sort(F.collect_list(F.struct("rank", "aid"))).alias("l")
    ).select(
        F.concat_ws("_", F.col("session").cast("string"), F.col("action")).alias("session_type"),
        F.transform("l", lambda x: x["aid"]).alias("r_items"),
    )
    j = base_lists.join(rr, "session_type", "left")
    items = F.coalesce(F.col("r_items"), F.slice("items", 1, k))
    return j.select(
        "session_type", F.array_join(F.transform(items, lambda x: x.cast("string")), " ").alias("labels")
    )


def scored_ranking(scores: DataFrame, folds: int = 5) -> DataFrame:
    """``session, action, aid, score`` from fold scores: mean of those present, rounded to 9
    places; rows without any drop."""
    s = mean_fold_score(scores, folds).filter(F.col("n_folds") > 0)
    return s.select("session", "action", "aid", round9("score").alias("score"))
