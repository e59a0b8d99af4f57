"""Candidate tables: merging generator lists, labelling, filtering, sampling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import seeded_hash

# Fill value of a rank or score that a source does not give a candidate; it is not a rank.
MISSING_RANK = 999


def merge_candidate_ranks(lists: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct ``(session, aid)`` of the named ranked lists, with
    ``rank_<name>`` per list (its best rank) or 999 if absent. One aggregate, no joins."""
    names = list(lists)
    u = None
    for name, df in lists.items():
        part = df.select("session", "aid", "rank", F.lit(name).alias("_list"))
        u = part if u is None else u.unionByName(part)
    aggs = [
        F.coalesce(F.min(F.when(F.col("_list") == n, F.col("rank"))), F.lit(MISSING_RANK))
        .cast("int").alias(f"rank_{n}")
        for n in names
    ]
    return u.groupBy("session", "aid").agg(*aggs)


def union_candidates(items: DataFrame) -> DataFrame:
    """Distinct ``(session, type, aid)`` over all sources of ``(source, session, type, pos, aid)``,
    without padding item -1, with the number of sources and the best position."""
    return (
        items.filter(F.col("aid") != -1)
        .groupBy("session", "type", "aid")
        .agg(
            F.count_distinct("source").cast("int").alias("n_sources"),
            F.min("pos").cast("int").alias("best_pos"),
        )
    )


def label_items(labels: DataFrame) -> DataFrame:
    """Distinct ``(session, type, aid)`` of the ground-truth lists."""
    return labels.select("session", "type", F.explode("ground_truth").alias("aid")).dropDuplicates()


def label_lists(labels: DataFrame) -> DataFrame:
    """One ``ground_truth`` list of distinct items per session and type, also where several rows hold its labels."""
    return label_items(labels).groupBy("session", "type").agg(F.sort_array(F.collect_set("aid")).alias("ground_truth"))


def label_candidates(candidates: DataFrame, labels: DataFrame, key: str = "type") -> DataFrame:
    """``target`` = 1 if the candidate is in that session's ground truth for the type.

    A left join against distinct label items: labels never add or repeat rows.
    """
    li = label_items(labels).withColumnRenamed("type", key).withColumn("target", F.lit(1))
    return candidates.join(li, ["session", key, "aid"], "left").withColumn(
        "target", F.coalesce(F.col("target"), F.lit(0)).cast("int")
    )


def sessions_with_positives(labelled: DataFrame, key: str = "type") -> DataFrame:
    """Rows of ``(session, type)`` groups that have at least one positive."""
    w = Window.partitionBy("session", key)
    return labelled.withColumn("_p", F.max("target").over(w)).filter(F.col("_p") == 1).drop("_p")


def sample_negatives(labelled: DataFrame, n: int = 50, seed: int = 42, key: str = "type") -> DataFrame:
    """All positives and the ``min(negatives, n·positives)`` negatives with the smallest
    ``h(seed:session:aid)``, ties smaller aid, per ``(session, type)``; groups without a
    positive keep nothing."""
    w = Window.partitionBy("session", key)
    neg_order = Window.partitionBy("session", key, "target").orderBy(
        seeded_hash(seed, "session", "aid"), F.col("aid")
    )
    x = labelled.withColumn("_p", F.sum("target").over(w)).withColumn(
        "_r", F.row_number().over(neg_order)
    )
    keep = (F.col("target") == 1) | ((F.col("_p") > 0) & (F.col("_r") <= F.col("_p") * F.lit(n)))
    return x.filter(keep).drop("_p", "_r")


def group_folds(sessions: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold ``h(seed:session) mod n_folds`` per distinct session; a session is never split."""
    return sessions.select("session").distinct().select(
        "session", F.pmod(seeded_hash(seed, "session"), F.lit(n_folds)).cast("int").alias("fold")
    )
