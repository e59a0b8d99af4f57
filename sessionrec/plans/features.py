"""The ranker's feature table for a set of candidates.

Groups: generator ranks and kNN scores (7), embedding cosines to recent and
last-by-type items (8), co-visitation weights to those anchors (24), and
session, item, repeat and history statistics (32): 71 features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.operators import features as feat
from sessionrec.operators import knn
from sessionrec.operators.weights import weights_action, weights_action_and_recency, weights_recency
from sessionrec.plans.rules import merged_full_edges
from sessionrec.sources.tables import unique_events

KNN_RUNS = {
    "knn_action_cosine": (weights_action, False, 100),
    "knn_action_tfidf": (weights_action, True, 200),
    "knn_recency_cosine": (weights_recency, False, 100),
    "knn_recency_tfidf": (weights_recency, True, 200),
}

_WEIGHT_COLUMN = {weights_action: "action", weights_recency: "recency"}

MATRICES = ["co", "b2b", "clk"]


def knn_candidate_scores(train: DataFrame, events: DataFrame, k: int = 100, runs=tuple(KNN_RUNS)) -> DataFrame:
    """Item-kNN scores ``(session, aid, <run>...)`` of the sessions of ``events``, null where the item is not in a run's top ``k``.

    Neighbours come from ``train`` with each run's weighting, session weights from
    ``events`` with the same weighting. Both weightings come from one aggregate,
    and all runs share one session self-join and one scoring join.
    """
    tw = weights_action_and_recency(train)
    src = {n: _WEIGHT_COLUMN[KNN_RUNS[n][0]] for n in runs}
    x = knn.with_idf(tw).select(
        "session", "aid",
        *[(F.sqrt(src[n]) * F.col("_idf") if KNN_RUNS[n][1] else F.col(src[n])).alias(n) for n in runs],
    )
    nb = knn.item_knn_multi(x, {n: KNN_RUNS[n][2] for n in runs}, events)
    return knn.knn_scores_multi(weights_action_and_recency(events), nb, src, k)


def covisit_anchor_features(cands: DataFrame, events: DataFrame, train: DataFrame, kinds=tuple(feat.ANCHORS)) -> DataFrame:
    """Co-visitation weights candidate → recent items (15) and → last-by-type items (9)."""
    return feat.anchor_edge_features(cands, feat.session_anchors(events, kinds), merged_full_edges(train), MATRICES, kinds)


def embedding_anchor_features(cands: DataFrame, events: DataFrame, vectors: DataFrame, kinds=tuple(feat.ANCHORS)) -> DataFrame:
    """Cosines candidate ↔ recent items (5) and ↔ last-by-type items (3)."""
    return feat.anchor_cosine_features(cands, feat.session_anchors(events, kinds), vectors, kinds)


def entity_feature_table(cands: DataFrame, events: DataFrame, train: DataFrame) -> DataFrame:
    """Session statistics from the sessions' own events; item statistics from train plus them."""
    log = unique_events(train.unionByName(events.select(*train.columns)))
    return feat.entity_features(
        cands,
        feat.session_action_features(events),
        feat.item_action_features(log),
        feat.item_repeat_features(log),
        feat.session_item_history(events),
    )


#: The groups of the 71 ranker features, in model order.
FEATURE_GROUPS = ("source_scores", "embedding_anchors", "covisit_anchors", "entity")


#: How the columns of each group begin; those of ``entity`` are the rest.
GROUP_PREFIXES = {
    "source_scores": ("rank_", "knn_"),
    "embedding_anchors": ("cos_",),
    "covisit_anchors": tuple(f"{m}_" for m in MATRICES),
    "session_time": ("session_hm_", "session_wd_", "session_hr_"),
    "item_time": ("item_hm_", "item_wd_", "item_hr_"),
    "embedding_columns": ("emb_",),
}


def columns_of_groups(features: list[str], groups) -> list[str]:
    """Those of the feature columns ``features`` that belong to ``groups``."""
    def group_of(column):
        return next((g for g, prefixes in GROUP_PREFIXES.items() if column.startswith(prefixes)), "entity")

    return [c for c in features if group_of(c) in groups]


def _prefixed(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return df.select(key, *[F.col(c).alias(prefix + c) for c in df.columns if c != key])


def candidate_features(cands: DataFrame, events: DataFrame, train: DataFrame, vectors: DataFrame,
                       source_scores: DataFrame | None, groups=FEATURE_GROUPS) -> list[DataFrame]:
    """The chosen feature groups, each keyed by ``session``, ``aid`` or both, in the order asked for.

    Beside ``FEATURE_GROUPS`` there are ``session_time`` and ``item_time`` (34 each) and ``embedding_columns`` (32).
    """
    build = {
        "source_scores": lambda: source_scores,
        "embedding_anchors": lambda: embedding_anchor_features(cands, events, vectors),
        "covisit_anchors": lambda: covisit_anchor_features(cands, events, train),
        "entity": lambda: entity_feature_table(cands, events, train),
        "session_time": lambda: _prefixed(feat.session_time_features(events), "session", "session_"),
        "item_time": lambda: _prefixed(feat.item_time_features(train), "aid", "item_"),
        "embedding_columns": lambda: feat.embedding_columns(cands, vectors),
    }
    if unknown := set(groups) - set(build):
        raise ValueError(f"unknown feature groups {sorted(unknown)}; choose from {sorted(build)}")
    return [build[g]() for g in groups]
