"""Candidates with features: to train rankers on the log alone, and to rank items for new sessions.

For training, the log is split by :func:`validation_split`; the validation input plays the
part of the sessions to serve and its future gives the labels. Labelled candidates are
reduced to sessions with a positive, and negatives are sampled. Item vectors are learned
from the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import TYPE_NAMES
from sessionrec.operators import candidates as cand
from sessionrec.operators import features as feat
from sessionrec.operators import knn
from sessionrec.operators.factors import item_embeddings
from sessionrec.operators.prepare import validation_split
from sessionrec.operators.weights import weights_action_and_recency
from sessionrec.plans import features as plan_features
from sessionrec.plans import rules as plan_rules
from sessionrec.sources import storage
from sessionrec.sources.tables import unique_events


def stored_split(events: DataFrame) -> tuple[DataFrame, ...]:
    """:func:`validation_split` with its three tables written once to the shared folder."""
    return tuple(storage.materialize(df, events.sparkSession, f"split_{name}")
                 for name, df in zip(("train", "input", "labels"), validation_split(events)))


def with_features(rows: DataFrame, train: DataFrame, sessions: DataFrame, ranks: DataFrame, scores: DataFrame,
                  vectors: DataFrame | None = None, groups=plan_features.FEATURE_GROUPS) -> DataFrame:
    """``rows`` (``session, aid, ...``) with the chosen feature groups, all 71 features by default.

    ``sessions`` holds the visible events of the sessions, ``ranks`` their rule candidates and ``scores`` the
    rows of :func:`plan_features.knn_candidate_scores`. Features are computed once per distinct ``(session, aid)``.
    """
    spark = rows.sparkSession
    if vectors is None:
        log = unique_events(train.unionByName(sessions))
        vectors = storage.materialize(item_embeddings(log), spark, "ranker_vectors")
    pairs = rows.select("session", "aid").distinct()
    source_scores = feat.source_score_features(
        ranks.join(pairs, ["session", "aid"], "left_semi"),
        scores.join(pairs, ["session", "aid"], "left_semi"),
        pairs,
    )
    return feat.assemble_features(
        rows, plan_features.candidate_features(pairs, sessions, train, vectors, source_scores, groups))


def ranker_dataset(events: DataFrame, action: str = "carts", negatives: int = 50, seed: int = 42,
                   vectors: DataFrame | None = None, rule_k: int = 200, knn_k: int = 100,
                   groups=plan_features.FEATURE_GROUPS, split: tuple[DataFrame, ...] | None = None,
                   everything: bool = False) -> DataFrame:
    """``session, aid, type, target`` and the features of ``groups`` (71 by default) for one action type.

    Candidates are the rule lists (top ``rule_k``) and the four item-kNN runs (top ``knn_k``).
    Every stage that later stages read more than once (the split, the rule and
    kNN candidates, the sampled labels, the vectors) is written once to the
    shared checkpoint folder and read back: no stage is recomputed, and a lost
    executor replays at most one stage. ``split`` is a :func:`stored_split` of ``events``, if there is one.

    The rows are meant for training: sessions with a positive, and a sample of their negatives. With ``everything``,
    all candidates of all sessions are returned and ``trained`` marks those rows.
    """
    spark = events.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        return storage.materialize(df, spark, f"ranker_{action}_{name}")

    train, valid_input, labels = split or stored_split(events)
    ranks = keep(plan_rules.rule_candidates(train, valid_input, rule_k), "rule_candidates")
    scores = keep(plan_features.knn_candidate_scores(train, valid_input, knn_k), "knn")
    pairs = ranks.select("session", "aid").unionByName(scores.select("session", "aid")).distinct()
    labelled = cand.label_candidates(pairs.withColumn("type", F.lit(action)), labels)
    sampled = cand.sample_negatives(cand.sessions_with_positives(labelled), negatives, seed)
    if everything:
        marks = keep(sampled.select("session", "aid", F.lit(True).alias("trained")), "sampled")
        rows = keep(labelled.join(marks, ["session", "aid"], "left").select(
            "session", "aid", "type", "target", F.coalesce("trained", F.lit(False)).alias("trained")), "labelled")
    else:
        rows = keep(sampled, "sampled").select("session", "aid", "type", "target")
    return with_features(rows, train, valid_input, ranks, scores,
                         vectors, groups)


def items_to_rank(train: DataFrame, sessions: DataFrame, ranks: DataFrame, knn_k: int = 100) -> DataFrame:
    """``session, type, aid``: what to rank for each action type of each session.

    Clicks: the items of two TF-IDF item-kNN lists, one weighting interactions by action and one by recency, with
    neighbours from the whole log. Carts and orders: those and the rule candidates.
    """
    spark = train.sparkSession
    log = unique_events(train.unionByName(sessions))
    weights = storage.materialize(weights_action_and_recency(log), spark, "ranker_weights")
    lists = {"action": "action", "recency": "recency"}
    scaled = knn.with_idf(weights).select(
        "session", "aid", *[(F.sqrt(c) * F.col("_idf")).alias(c) for c in lists])
    neighbors = knn.item_knn_multi(scaled, {name: 200 for name in lists}, sessions)
    visible = weights.join(sessions.select("session").distinct(), "session", "left_semi")
    near = knn.knn_scores_multi(visible, neighbors, lists, knn_k)

    def of_types(df: DataFrame, types) -> DataFrame:
        return df.select("session", F.explode(F.array(*[F.lit(t) for t in types])).alias("type"), "aid")

    return of_types(near, TYPE_NAMES).unionByName(of_types(ranks, ("carts", "orders"))).distinct()


def candidates_with_features(train: DataFrame, sessions: DataFrame, labels: DataFrame | None = None,
                             negatives: int = 50, seed: int = 42) -> DataFrame:
    """:func:`items_to_rank` with the 71 features: ``session, type, aid, ...``.

    With ``labels``, the rows also have ``target``; only sessions with a positive stay, with ``negatives``
    sampled negatives per positive. Training and serving share this function, so both see the same features.
    """
    spark = train.sparkSession
    ranks = storage.materialize(plan_rules.rule_candidates(train, sessions, 200), spark, "ranker_rule_candidates")
    scores = storage.materialize(plan_features.knn_candidate_scores(train, sessions, 100), spark, "ranker_knn")
    rows = items_to_rank(train, sessions, ranks)
    if labels is not None:
        rows = cand.sample_negatives(cand.sessions_with_positives(cand.label_candidates(rows, labels)), negatives, seed)
    return with_features(storage.materialize(rows, spark, "ranker_items"), train, sessions, ranks, scores)
