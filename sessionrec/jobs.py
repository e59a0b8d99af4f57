"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job reads the Parquet tables it needs (``train_events``, ``test_sessions``,
``test_labels``, ``submission_rows``, ``ranker_scores``, ``item_vectors``,
``session_factors``), composes operators from :mod:`sessionrec.operators`, and
returns the result DataFrame. Jobs whose output is a table other jobs read also
write it, under a fresh folder below the session's ``spark.checkpoint.dir``
(or ``out_dir`` when given), and return it read back.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.functions.columns import MS_PER_DAY, TYPE_NAMES, round9, top_k_per_group
from sessionrec.operators import candidates as cand
from sessionrec.operators import (
    covisit, factors, features, knn, learn, metrics, prepare, profile, ranking, recommend, weights,
)
from sessionrec.plans import features as plan_features
from sessionrec.plans import ranker_data
from sessionrec.plans import rules as plan_rules
from sessionrec.sources import ingest, storage, submissions, tables
from sessionrec.streaming import jobs as streams

log = logging.getLogger("sessionrec")

DEFAULT_SOURCES = ("rules_v1", "knn_tfidf", "reranked")
WEEK_MS = 7 * MS_PER_DAY


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else storage.job_dir(spark, name)


def _train(spark, data_dir):
    return tables.train_events(spark, data_dir)


def _test(spark, data_dir):
    """Test events mapped as at ingestion, one row per distinct event."""
    return ingest.flatten_sessions(tables.test_sessions(spark, data_dir))


def _source_lists(spark, data_dir, source: str | None, k: int | None = None) -> DataFrame:
    rows = tables.submission_rows(spark, data_dir)
    if source is not None:
        rows = rows.filter(F.col("source") == source)
    return submissions.valid_lists(rows, k)


# ---------------------------------------------------------------- sources and sinks


def ingest_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten raw session lines to clean events; quarantine the rest; report counts.

    Kept and quarantined events come from one scan and are written as one table
    partitioned by ``status``; a one-row report of lines and events read, kept
    and quarantined is written beside it.
    """
    out = _out(spark, "ingest_sessions", out_dir)
    raw = tables.test_sessions(spark, data_dir)
    events = storage.write_table(ingest.split_events(raw), f"{out}/events", partition_by="status")
    kept = events.filter("status = 'kept'").select("session", "aid", "ts", "type")
    read = ingest.read_counts(raw).first()
    status = {r["status"]: r["n"] for r in events.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = {
        "lines_read": int(read["lines_read"]),
        "events_read": int(read["events_read"]),
        "kept": int(status.get("kept", 0)),
        "quarantined": int(status.get("quarantined", 0)),
    }
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{out}/report")
    log.info("ingest_sessions: %s", report)
    return kept


def ingest_session_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log in text form as clean events; unreadable lines and unmappable events are written beside them."""
    out = _out(spark, "ingest_session_lines", out_dir)
    parsed = ingest.parse_session_lines(tables.read_table(spark, data_dir, "session_lines", ["line_id", "line"]))
    storage.write_table(parsed.filter("reason is not null").select("line_id", "reason").distinct(), f"{out}/bad_lines")
    events = storage.write_table(ingest.split_events(parsed.filter("reason is null")), f"{out}/events", partition_by="status")
    return events.filter("status = 'kept'").select("session", "aid", "ts", "type")


def import_submission_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per recommended item from the CSV text of several sources; rejected text is written."""
    out = _out(spark, "import_submission_files", out_dir)
    parsed = submissions.parse_csv_lines(tables.read_table(spark, data_dir, "submission_lines", ["source", "line_id", "line"]))
    lists = storage.write_table(submissions.first_lists(parsed), f"{out}/lists")
    storage.write_table(submissions.rejected_text(parsed, lists), f"{out}/rejected")
    return submissions.explode_lists(lists)


def canonical_events(spark: SparkSession, data_dir: str, since: int | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """The event table every later job reads, written partitioned by ``split``."""
    out = _out(spark, "canonical_events", out_dir)
    ev = prepare.canonical_events(_train(spark, data_dir), tables.test_sessions(spark, data_dir), since)
    return storage.write_table(ev, out, partition_by="split").select("session", "aid", "ts", "type", "split")


def bucketed_events(spark: SparkSession, data_dir: str, table: str | None = None, buckets: int = 64,
                    out_dir: str | None = None) -> DataFrame:
    """The training log without repeats, stored in buckets of whole sessions and registered as a table.

    Operators that work by session, such as :func:`profile.session_profile`, read ``spark.table(table)`` without moving an
    event, so the log is shuffled once for all of them. At best a bucket holds some hundred megabytes.
    """
    out = _out(spark, "bucketed_events", out_dir)
    events = tables.train_events(spark, data_dir, unique=False).repartition(buckets, "session").dropDuplicates()
    return storage.write_bucketed(events, out, table or f"events_{uuid.uuid4().hex}", "session", ["session", "ts", "type", "aid"], buckets)


def read_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per recommended item; rejected rows and tokens are written and counted."""
    rows = tables.submission_rows(spark, data_dir)
    out = _out(spark, "read_submission", out_dir)
    rej = storage.write_table(submissions.rejected(rows), f"{out}/rejected")
    counts = {r["reason"]: r["n"] for r in rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("read_submission rejected: %s", counts)
    return submissions.read_submission(rows)


def write_submission(spark: SparkSession, data_dir: str, copy_to_all: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Format the averaged ranker scores as submission rows and write gzip CSV."""
    scored = ranking.scored_ranking(tables.ranker_scores(spark, data_dir))
    top = metrics.ranked(scored, 20)
    if copy_to_all:
        clicks = top.filter(F.col("action") == "clicks")
        top = clicks.select("session", F.explode(F.array(*[F.lit(t) for t in TYPE_NAMES])).alias("action"),
                            "rank", "aid")
    rows = submissions.ranked_to_rows(top, 20, type_col="action")
    out = _out(spark, "write_submission", out_dir)
    submissions.write_csv_gz(rows, out)
    return submissions.read_csv(spark, out)


def last_actions_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baseline: the 20 latest distinct item-type actions, the same list for all three types."""
    top = recommend.recommend_last_actions(_test(spark, data_dir), 20)
    ranked = top.select("session", F.explode(F.array(*[F.lit(t) for t in TYPE_NAMES])).alias("type"), "rank", "aid")
    rows = submissions.ranked_to_rows(ranked, 20)
    out = _out(spark, "last_actions_submission", out_dir)
    submissions.write_csv_gz(rows, out)
    return submissions.read_csv(spark, out)


def serve_recommendations(spark: SparkSession, data_dir: str, base_source: str = "rules_v1",
                          out_dir: str | None = None) -> DataFrame:
    """Top 20 by averaged fold score per session and action, base list as fallback, gzip CSV."""
    scored = ranking.scored_ranking(tables.ranker_scores(spark, data_dir))
    top = metrics.ranked(scored, 20)
    rows = tables.submission_rows(spark, data_dir).filter(F.col("source") == base_source)
    base = ranking.normalized_lists(rows, 20).select("session_type", "items")
    served = ranking.serve_lists(top, base, 20)
    out = _out(spark, "serve_recommendations", out_dir)
    submissions.write_csv_gz(served, out)
    return submissions.read_csv(spark, out)


# ---------------------------------------------------------------- projections, filters, splits


def event_calendar(spark, data_dir, tz: str = "UTC"):
    return prepare.event_calendar(_train(spark, data_dir), tz)


def event_positions(spark, data_dir, n_last: int = 5):
    return prepare.event_positions(_train(spark, data_dir), n_last)


def warm_filter(spark, data_dir, variant: str | None = None):
    return prepare.warm_filter(_train(spark, data_dir), variant)


def buyer_cohort(spark, data_dir, since: int = prepare.VALID_START_MS):
    return prepare.buyer_cohort(_train(spark, data_dir), since)


def encode_ids(spark, data_dir, out_dir: str | None = None):
    """Dense indices of the training log applied to the test events; reverse maps written."""
    events, smap, imap = prepare.encode_ids(_train(spark, data_dir), _test(spark, data_dir))
    out = _out(spark, "encode_ids", out_dir)
    smap = storage.write_table(smap, f"{out}/session_map")
    imap = storage.write_table(imap, f"{out}/item_map")
    return prepare.apply_index(events, smap, imap)


def session_sequences(spark, data_dir, transactions_only: bool = False):
    return prepare.session_sequences(_train(spark, data_dir), transactions_only)


def temporal_split(spark, data_dir, start: int = prepare.VALID_START_MS, end: int = prepare.VALID_END_MS):
    return prepare.temporal_split(_train(spark, data_dir), start, end)


def truncate_sessions(spark, data_dir, seed: int = 42):
    return prepare.truncate_sessions(_train(spark, data_dir), seed)


def ground_truth(spark, data_dir, cutoff: int = prepare.VALID_START_MS):
    return prepare.ground_truth(_train(spark, data_dir), cutoff)


def session_holdout(spark, data_dir, n: int = 1000, seed: int = 42):
    return prepare.session_holdout(_train(spark, data_dir), n, seed)


def leave_last_out(spark, data_dir):
    return prepare.leave_last_out(_train(spark, data_dir))


def validation_split(spark, data_dir, out_dir: str | None = None):
    """Train part, validation input and labels, all three written; returns the labels."""
    train, valid_input, labels = prepare.validation_split(_train(spark, data_dir))
    out = _out(spark, "validation_split", out_dir)
    storage.write_table(train, f"{out}/train")
    storage.write_table(valid_input, f"{out}/valid_input")
    return storage.write_table(labels, f"{out}/labels")


# ---------------------------------------------------------------- profiles


def session_profile(spark, data_dir):
    return profile.session_profile(_train(spark, data_dir))


def item_profile(spark, data_dir):
    return profile.item_profile(_train(spark, data_dir))


def popular_items(spark, data_dir, k: int = 20):
    return profile.popular_items(_train(spark, data_dir), k)


def daily_session_stats(spark, data_dir, tz: str = "UTC"):
    return profile.daily_session_stats(_train(spark, data_dir), tz)


def session_length_distribution(spark, data_dir):
    return profile.session_length_distribution(_train(spark, data_dir))


def session_length_quantiles_approx(spark, data_dir):
    return profile.session_length_quantiles_approx(_train(spark, data_dir))


def item_reach_approx(spark, data_dir):
    return profile.item_reach_approx(tables.train_events(spark, data_dir, unique=False))


def item_reach_exact(spark, data_dir):
    return profile.item_reach_exact(tables.train_events(spark, data_dir, unique=False))


def type_reach_summary(spark, data_dir):
    return profile.type_reach_summary(_train(spark, data_dir))


def catalog_overlap(spark, data_dir):
    return profile.catalog_overlap(_train(spark, data_dir), _test(spark, data_dir))


def feature_drift(spark, data_dir, split_ts: int = prepare.VALID_START_MS):
    ev = _train(spark, data_dir)
    feats = features.session_action_features(ev).join(profile.session_sides(ev, split_ts), "session")
    return profile.feature_drift(feats, F.col("side"), 20)


# ---------------------------------------------------------------- weights


def weights_action(spark, data_dir):
    return weights.weights_action(_train(spark, data_dir))


def weights_recency(spark, data_dir):
    return weights.weights_recency(_train(spark, data_dir))


def weights_clicks(spark, data_dir):
    return weights.weights_clicks(tables.train_events(spark, data_dir, unique=False))


def weights_orders(spark, data_dir):
    return weights.weights_orders(tables.train_events(spark, data_dir, unique=False))


# ---------------------------------------------------------------- item-to-item models


def covisit_carts_orders(spark, data_dir):
    return covisit.covisit_carts_orders(_train(spark, data_dir))


def covisit_buy2buy(spark, data_dir):
    return covisit.covisit_buy2buy(_train(spark, data_dir))


def covisit_clicks(spark, data_dir):
    return covisit.covisit_clicks(_train(spark, data_dir))


def covisit_latest_type(spark, data_dir):
    return covisit.covisit_latest_type(_train(spark, data_dir))


def top_neighbors(spark, data_dir):
    """The three pruned matrices in one table, tagged by ``matrix``."""
    return covisit.pruned_edges(_train(spark, data_dir))


def covisit_symmetric(spark, data_dir):
    """The three full matrices with events paired only within the period in both directions."""
    return covisit.matrix_edges(_train(spark, data_dir), symmetric=True)


def next_item_transitions(spark, data_dir, k: int = 50):
    return covisit.next_item_transitions(_train(spark, data_dir), k)


def item_knn_cosine(spark, data_dir, k: int = 100, recency_weights: bool = False):
    ev = _train(spark, data_dir)
    w = weights.weights_recency(ev) if recency_weights else weights.weights_action(ev)
    return knn.item_knn_cosine(w, k)


def item_knn_tfidf(spark, data_dir, k: int = 200, recency_weights: bool = False):
    ev = _train(spark, data_dir)
    w = weights.weights_recency(ev) if recency_weights else weights.weights_action(ev)
    return knn.item_knn_tfidf(w, k)


# ---------------------------------------------------------------- candidate generators


def recommend_last_actions(spark, data_dir, k: int = 20):
    return recommend.recommend_last_actions(_test(spark, data_dir), k)


def recommend_history(spark, data_dir):
    return recommend.recommend_history(_test(spark, data_dir))


def recommend_next_item(spark, data_dir, k: int = 20):
    train = _train(spark, data_dir)
    trans = covisit.next_item_transitions(train, 50)
    popular = profile.popular_items(train, k).filter(F.col("scope") == "all").select("rank", "aid")
    return recommend.recommend_next_item(_test(spark, data_dir), trans, popular, k)


def _rule_list(spark, data_dir, t: str, k: int):
    return plan_rules.rule_lists(_train(spark, data_dir), _test(spark, data_dir), k, types=(t,)).drop("list")


def recommend_clicks(spark, data_dir, k: int = 20):
    return _rule_list(spark, data_dir, "clicks", k)


def recommend_carts(spark, data_dir, k: int = 20):
    return _rule_list(spark, data_dir, "carts", k)


def recommend_orders(spark, data_dir, k: int = 20):
    return _rule_list(spark, data_dir, "orders", k)


def recommend_item_knn(spark, data_dir, k: int = 100, drop_seen: bool = False):
    nb = knn.item_knn_cosine(weights.weights_action(_train(spark, data_dir)), 100)
    return knn.knn_scores(weights.weights_action(_test(spark, data_dir)), nb, k, drop_seen)


def merge_candidate_ranks(spark, data_dir, k: int = 200, out_dir: str | None = None):
    """Click, cart and order rule lists (top k) merged into one candidate table, written."""
    c = plan_rules.rule_candidates(_train(spark, data_dir), _test(spark, data_dir), k)
    return storage.write_table(c, _out(spark, "merge_candidate_ranks", out_dir))


def rule_candidates(spark, data_dir, k: int = 200, out_dir: str | None = None):
    """Rule candidates of every test session with their three ranks, written."""
    c = plan_rules.rule_candidates(_train(spark, data_dir), _test(spark, data_dir), k)
    return storage.write_table(c, _out(spark, "rule_candidates", out_dir))


def knn_candidates(spark, data_dir, k: int = 100, out_dir: str | None = None):
    """Recency-weighted TF-IDF item-kNN candidates of the test sessions.

    The log is the training log plus the test events; interaction weights and
    the neighbour table are written before the candidates.
    """
    out = _out(spark, "knn_candidates", out_dir)
    test = _test(spark, data_dir)
    logs = tables.unique_events(_train(spark, data_dir).unionByName(test))
    w = storage.write_table(weights.weights_recency(logs), f"{out}/weights")
    nb = storage.write_table(knn.item_knn_tfidf(w, 200), f"{out}/neighbors")
    sess_w = w.join(test.select("session").distinct(), "session", "left_semi")
    return storage.write_table(knn.knn_scores(sess_w, nb, k), f"{out}/candidates")


# ---------------------------------------------------------------- candidate sets


def union_candidates(spark, data_dir):
    return cand.union_candidates(submissions.read_submission(tables.submission_rows(spark, data_dir)))


def label_candidates(spark, data_dir):
    c = union_candidates(spark, data_dir).select("session", "type", "aid")
    return cand.label_candidates(c, tables.test_labels(spark, data_dir))


def sessions_with_positives(spark, data_dir):
    return cand.sessions_with_positives(label_candidates(spark, data_dir))


def sample_negatives(spark, data_dir, n: int = 50, seed: int = 42):
    return cand.sample_negatives(label_candidates(spark, data_dir), n, seed)


def group_folds(spark, data_dir, n_folds: int = 5, seed: int = 42):
    return cand.group_folds(tables.test_labels(spark, data_dir), n_folds, seed)


# ---------------------------------------------------------------- features


def session_action_features(spark, data_dir):
    return features.session_action_features(_train(spark, data_dir))


def item_action_features(spark, data_dir):
    return features.item_action_features(_train(spark, data_dir))


def session_time_features(spark, data_dir):
    return features.session_time_features(_train(spark, data_dir))


def item_time_features(spark, data_dir):
    return features.item_time_features(_train(spark, data_dir))


def item_repeat_features(spark, data_dir):
    return features.item_repeat_features(tables.train_events(spark, data_dir, unique=False))


def session_item_history(spark, data_dir):
    return features.session_item_history(_train(spark, data_dir))


def recent_items(spark, data_dir):
    return features.recent_items(_train(spark, data_dir))


def last_item_by_type(spark, data_dir):
    return features.last_item_by_type(_train(spark, data_dir))


def _candidate_pairs(spark, data_dir):
    return union_candidates(spark, data_dir).select("session", "aid").distinct()


def covisit_recent_features(spark, data_dir):
    return plan_features.covisit_anchor_features(
        _candidate_pairs(spark, data_dir), _test(spark, data_dir), _train(spark, data_dir), ("recent",))


def covisit_last_type_features(spark, data_dir):
    return plan_features.covisit_anchor_features(
        _candidate_pairs(spark, data_dir), _test(spark, data_dir), _train(spark, data_dir), ("last",))


def embedding_recent_features(spark, data_dir):
    return plan_features.embedding_anchor_features(
        _candidate_pairs(spark, data_dir), _test(spark, data_dir), tables.item_vectors(spark, data_dir), ("recent",))


def embedding_last_type_features(spark, data_dir):
    return plan_features.embedding_anchor_features(
        _candidate_pairs(spark, data_dir), _test(spark, data_dir), tables.item_vectors(spark, data_dir), ("last",))


def embedding_columns(spark, data_dir):
    return features.embedding_columns(_candidate_pairs(spark, data_dir), tables.item_vectors(spark, data_dir))


def _source_scores(spark, train, test, cands: DataFrame | None = None):
    """Rule ranks and the four kNN scores per candidate; the two inputs are written once each."""
    ranks = storage.materialize(plan_rules.rule_candidates(train, test, 200), spark, "rule_candidates")
    scores = storage.materialize(plan_features.knn_candidate_scores(train, test, 100), spark, "knn_scores")
    return features.source_score_features(ranks, scores, cands)


def source_score_features(spark, data_dir):
    return _source_scores(spark, _train(spark, data_dir), _test(spark, data_dir))


def entity_features(spark, data_dir):
    return plan_features.entity_feature_table(
        _candidate_pairs(spark, data_dir), _test(spark, data_dir), _train(spark, data_dir)
    )


def assemble_features(spark, data_dir, sessions: DataFrame | None = None, groups=plan_features.FEATURE_GROUPS):
    """Labelled stored candidates with the chosen feature groups (all 71 ranker features), optionally for some sessions."""
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    labelled = label_candidates(spark, data_dir)
    pairs = labelled.select("session", "aid").distinct()
    scores = _source_scores(spark, train, test, pairs) if "source_scores" in groups else None
    tables_of = plan_features.candidate_features(pairs, test, train, tables.item_vectors(spark, data_dir), scores, groups)
    return features.assemble_features(labelled, tables_of, sessions)


# ---------------------------------------------------------------- ranking and ensembling


def fold_ensemble_scores(spark, data_dir):
    return ranking.fold_ensemble_scores(tables.ranker_scores(spark, data_dir))


def rank_top_k(spark, data_dir, k: int = 20):
    return ranking.rank_top_k(ranking.scored_ranking(tables.ranker_scores(spark, data_dir)), k)


def overlay_fallback(spark, data_dir, base: str = "rules_v1", overlay: str = "reranked"):
    lists = ranking.normalized_lists(tables.submission_rows(spark, data_dir))
    b = lists.filter(F.col("source") == base).select("session_type", "items")
    o = lists.filter(F.col("source") == overlay).select("session_type", "items")
    return ranking.overlay_fallback(b, o)


def ensemble_submissions(spark, data_dir, weights_by_source: dict | None = None):
    w = weights_by_source or {s: 1.0 for s in DEFAULT_SOURCES}
    return ranking.vote_ensemble(ranking.normalized_lists(tables.submission_rows(spark, data_dir)), w, 20)


# ---------------------------------------------------------------- evaluation


def _hits(spark, data_dir, source: str, k: int):
    lists = _source_lists(spark, data_dir, source, k)
    sessions = metrics.input_sessions(tables.test_sessions(spark, data_dir))
    return metrics.session_hits(lists, tables.test_labels(spark, data_dir), sessions, k)


def session_hits(spark, data_dir, source: str = "reranked", k: int = 20):
    return _hits(spark, data_dir, source, k)


def evaluate_submission(spark, data_dir, source: str = "reranked"):
    return metrics.recall_by_type(_hits(spark, data_dir, source, 20))


def weighted_recall(spark, data_dir, k: int = 20):
    lists = _source_lists(spark, data_dir, None, k)
    sessions = metrics.input_sessions(tables.test_sessions(spark, data_dir))
    return metrics.weighted_recall(lists, tables.test_labels(spark, data_dir), sessions, k)


def _scored(spark, data_dir):
    return metrics.scored_candidates(tables.ranker_scores(spark, data_dir), tables.test_labels(spark, data_dir))


def ranker_recall_macro(spark, data_dir):
    return metrics.ranker_recall_macro(_scored(spark, data_dir))


def ranker_recall_micro(spark, data_dir):
    return metrics.ranker_recall_micro(_scored(spark, data_dir))


def out_of_fold_recall(spark, data_dir):
    scored = metrics.scored_candidates(tables.ranker_scores(spark, data_dir))
    return metrics.out_of_fold_recall(scored, tables.test_labels(spark, data_dir))


def ranking_metrics(spark, data_dir):
    scored = metrics.scored_candidates(tables.ranker_scores(spark, data_dir))
    return metrics.ranking_metrics(scored, tables.test_labels(spark, data_dir))


def classifier_metrics(spark, data_dir):
    return metrics.classifier_metrics(metrics.scored_candidates(
        tables.ranker_scores(spark, data_dir), tables.test_labels(spark, data_dir), rounded=False))


def candidate_hit_rate(spark, data_dir):
    items = submissions.read_submission(tables.submission_rows(spark, data_dir))
    return metrics.candidate_hit_rate(items.select("source", "session", "type", "aid"),
                                      tables.test_labels(spark, data_dir))


def history_recall_ceiling(spark, data_dir, source: str = "rules_v1"):
    return metrics.history_recall_ceiling(
        _test(spark, data_dir).select("session", "aid"),
        _source_lists(spark, data_dir, source, 20),
        tables.test_labels(spark, data_dir),
    )


def labels_in_history_rate(spark, data_dir):
    return metrics.labels_in_history_rate(_test(spark, data_dir), tables.test_labels(spark, data_dir))


def repeat_cart_analysis(spark, data_dir, source: str = "rules_v1"):
    carts = _source_lists(spark, data_dir, source, 20).filter(F.col("type") == "carts")
    return metrics.repeat_cart_analysis(
        tables.train_events(spark, data_dir, unique=False), _test(spark, data_dir),
        tables.test_labels(spark, data_dir), carts,
    )


def error_breakdown(spark, data_dir, source: str = "reranked"):
    lengths = _test(spark, data_dir).groupBy("session").agg(F.count(F.lit(1)).alias("length"))
    return metrics.error_breakdown(_hits(spark, data_dir, source, 20), lengths)


def list_overlap(spark, data_dir, a: str = "rules_v1", b: str = "knn_tfidf", k: int = 20):
    """Per session and type, the share of a's items that b also lists; the mean per type is logged."""
    ov = metrics.list_overlap(_source_lists(spark, data_dir, a, k), _source_lists(spark, data_dir, b, k))
    means = {r["type"]: r["m"] for r in ov.groupBy("type").agg(F.avg("share").alias("m")).collect()}
    log.info("list_overlap mean share per type: %s", means)
    return ov


def click_recall_validation(spark, data_dir, out_dir: str | None = None):
    """Split the log, build click co-visitation, recommend 20 items per validation session
    and report click recall; the pruned matrix and the lists are written."""
    out = _out(spark, "click_recall_validation", out_dir)
    train, valid_input, labels = prepare.validation_split(_train(spark, data_dir))
    logs = tables.unique_events(train.unionByName(valid_input))
    clicks = storage.write_table(
        covisit.top_neighbors(covisit.covisit_clicks(logs), covisit.TOP_NEIGHBORS["clicks"]), f"{out}/matrix"
    )
    recs = plan_rules.rule_lists(train, valid_input, 20, types=("clicks",),
                                 neighbors=clicks.withColumn("matrix", F.lit("clicks"))).drop("list")
    recs = storage.write_table(recs, f"{out}/recommendations")
    pred = recs.groupBy("session").agg(F.collect_set("aid").alias("pred"))
    lab = labels.filter(F.col("type") == "clicks").select("session", F.array_distinct("ground_truth").alias("l"))
    j = lab.join(pred, "session")
    return j.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.size(F.array_intersect("l", "pred"))).cast("long").alias("hits"),
        F.sum(F.least(F.lit(20), F.size("l"))).cast("long").alias("gt"),
    ).select("sessions", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("gt", F.lit(0)).alias("gt"),
             F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("gt")), F.lit(0.0)).alias("clicks_recall"))


def recommender_comparison(spark, data_dir, k: int = 20, out_dir: str | None = None):
    """Recall of four recommenders on one validation split of the log; each method's lists are written."""
    out = _out(spark, "recommender_comparison", out_dir)
    train, seen, labels = (storage.write_table(df, f"{out}/{name}") for name, df in zip(
        ("train", "valid_input", "labels"), prepare.validation_split(_train(spark, data_dir))))
    popular = profile.popular_items(train, k).filter(F.col("scope") == "all").select("rank", "aid")
    neighbors = knn.item_knn_cosine(weights.weights_action(train), 100, seen)
    same_for_all = {
        "last_actions": recommend.recommend_last_actions(seen, k),
        "next_item": recommend.recommend_next_item(seen, covisit.next_item_transitions(train, 50), popular, k),
        "item_knn": knn.knn_scores(weights.weights_action(seen), neighbors, k),
    }
    types = F.explode(F.array(*[F.lit(t) for t in TYPE_NAMES])).alias("type")
    for method, lists in same_for_all.items():
        storage.write_table(lists.select("session", "rank", "aid", types), f"{out}/lists/method={method}")
    storage.write_table(plan_rules.rule_lists(train, seen, k).select("session", "rank", "aid", F.col("list").alias("type")),
                        f"{out}/lists/method=rules")
    return metrics.compare_recall(spark.read.parquet(f"{out}/lists"), labels.join(seen, "session", "left_semi"),
                                  [*same_for_all, "rules"], k)


def weekly_backtest(spark, data_dir, weeks: int = 3, k: int = 20, out_dir: str | None = None):
    """Recall of the rule lists in the last ``weeks`` weeks of the log and, as week ``weeks + 1``, in the test week.

    Each week is split off as :func:`validation_split` does, so its lists come from the log before it. How far the weeks lie
    apart shows how much of a change in a local score is chance. The splits and lists of every week are written.
    """
    out = _out(spark, "weekly_backtest", out_dir)
    storage.checkpoint_root(spark)
    events = storage.write_table(_train(spark, data_dir), f"{out}/events")

    def recall(week: int) -> DataFrame:
        if week <= weeks:
            start = prepare.VALID_START_MS - (weeks - week) * WEEK_MS
            parts = prepare.validation_split(events, start, start + WEEK_MS)
        else:
            parts = events, _test(spark, data_dir), cand.label_lists(tables.test_labels(spark, data_dir))
        log_before, seen, labels = (storage.write_table(part, f"{out}/week={week}/{name}")
                                    for part, name in zip(parts, ("log", "input", "labels")))
        lists = storage.write_table(plan_rules.rule_lists(log_before, seen, k), f"{out}/week={week}/lists")
        lists = lists.select(F.lit("rules").alias("method"), F.col("list").alias("type"), "session", "rank", "aid")
        compared = metrics.compare_recall(lists, labels.join(seen, "session", "left_semi"), ["rules"], k)
        return compared.select(F.lit(week).alias("week"), "type", "recall")

    # One week after the other, so that the disks hold the shuffle files of one week only.
    return reduce(DataFrame.unionByName, map(recall, range(1, weeks + 2)))


#: Unions of candidate sources that :func:`candidate_source_comparison` compares.
SOURCE_UNIONS = {"+".join(parts): parts for parts in (
    ("rules",), ("tfidf",), ("rules", "tfidf"), ("rules", "cosine"), ("rules", "tfidf", "cosine"))}


def candidate_source_comparison(spark, data_dir, out_dir: str | None = None):
    """Hit rate and size of five unions of candidate sources on the local validation sessions, to choose the ranker's.

    ``rules`` are the three rule lists (top 200), ``tfidf`` and ``cosine`` the items scored by neighbours of that kind (top 100),
    with action and with recency weights. Each source's candidates are written.
    """
    out = _out(spark, "candidate_source_comparison", out_dir)
    train, seen, labels = ranker_data.stored_split(_train(spark, data_dir))
    scored = storage.materialize(
        plan_features.knn_candidate_scores(tables.unique_events(train.unionByName(seen)), seen, 100), spark, "knn_scores")
    lists = {"rules": plan_rules.rule_candidates(train, seen, 200)}
    lists |= {kind: scored.filter(F.coalesce(f"knn_action_{kind}", f"knn_recency_{kind}").isNotNull()) for kind in ("tfidf", "cosine")}
    for source, found in lists.items():
        storage.write_table(found.select("session", "aid").distinct(), f"{out}/candidates/source={source}")
    return metrics.compare_candidate_sources(
        spark.read.parquet(f"{out}/candidates"), labels.join(seen, "session", "left_semi"), SOURCE_UNIONS)


# ---------------------------------------------------------------- learned models


def item_embeddings(spark, data_dir, dim: int = 32, out_dir: str | None = None):
    """32-wide skip-gram item vectors from the training sessions, written keyed by aid."""
    vecs = factors.item_embeddings(_train(spark, data_dir), dim=dim)
    return storage.write_table(vecs, _out(spark, "item_embeddings", out_dir))


def recommend_als(spark, data_dir, k: int = 100, out_dir: str | None = None):
    """Implicit ALS on action weights of the training log plus the test events.

    Session and item factors are written beside the recommendations.
    """
    out = _out(spark, "recommend_als", out_dir)
    storage.checkpoint_root(spark)
    test = _test(spark, data_dir)
    logs = tables.unique_events(_train(spark, data_dir).unionByName(test))
    w = storage.write_table(weights.weights_action(logs), f"{out}/weights")
    smap = storage.write_table(prepare.dense_index(w, "session", "session_idx"), f"{out}/session_map")
    imap = storage.write_table(prepare.dense_index(w, "aid", "item_idx"), f"{out}/item_map")
    recs, sf, itf = factors.als_recommend(w, smap, imap, test, k=k)
    storage.write_table(sf, f"{out}/session_factors")
    storage.write_table(itf, f"{out}/item_factors")
    return storage.write_table(recs, f"{out}/recommendations")


def recommend_from_factors(spark, data_dir, k: int = 20):
    return factors.top_k_by_dot(tables.session_factors(spark, data_dir), tables.item_vectors(spark, data_dir), k)


def _ranker_data(spark, data_dir, action: str = "carts", dataset: str | None = None):
    """The stored training table in folder ``dataset``, or a new one from the tables as they are now."""
    if dataset:
        return spark.read.parquet(dataset)
    return storage.materialize(
        ranker_data.ranker_dataset(_train(spark, data_dir), action), spark, f"ranker_dataset_{action}")


def _folds(data):
    return cand.group_folds(data)


def ranker_training_dataset(spark, data_dir, action: str = "carts"):
    """Labelled candidates of the local validation split with the 71 features, written once."""
    return _ranker_data(spark, data_dir, action)


def train_pointwise_ranker(spark, data_dir, action: str = "carts", out_dir: str | None = None,
                           dataset: str | None = None):
    """Boosted-tree classifier, fold 0 validating with early stopping; its validation scores."""
    data = _ranker_data(spark, data_dir, action, dataset)
    out = _out(spark, "train_pointwise_ranker", out_dir)
    scores = learn.train_pointwise(data, _folds(data), out)
    return storage.write_table(scores, f"{out}/valid_scores")


def train_pairwise_ranker(spark, data_dir, action: str = "carts", out_dir: str | None = None,
                          dataset: str | None = None):
    """Boosted trees with a ranking objective, stopped on validation recall at 20; their validation scores."""
    data = _ranker_data(spark, data_dir, action, dataset)
    out = _out(spark, "train_pairwise_ranker", out_dir)
    scores, _ = learn.train_pairwise(data, _folds(data), out)
    return storage.write_table(scores, f"{out}/valid_scores")


def out_of_fold_scores(spark, data_dir, action: str = "carts", out_dir: str | None = None,
                       dataset: str | None = None):
    """Five grouped-fold models; every candidate scored by the model that never saw it."""
    data = _ranker_data(spark, data_dir, action, dataset)
    out = _out(spark, "out_of_fold_scores", out_dir)
    scores, _ = learn.out_of_fold_scores(data, _folds(data), out, parallel=5)
    return storage.write_table(scores, f"{out}/scores")


def tune_ranker(spark, data_dir, action: str = "carts", n_trials: int = 20, out_dir: str | None = None,
                dataset: str | None = None):
    """Seeded random search of depth, step and regularisation by out-of-fold macro recall."""
    data = _ranker_data(spark, data_dir, action, dataset)
    out = _out(spark, "tune_ranker", out_dir)
    return storage.write_table(learn.tune(data, _folds(data), n_trials), f"{out}/trials")


def feature_importance(spark, data_dir, action: str = "carts", out_dir: str | None = None,
                       dataset: str | None = None):
    """Mean split-gain share of every feature over the five fold models."""
    data = _ranker_data(spark, data_dir, action, dataset)
    out = _out(spark, "feature_importance", out_dir)
    _, models = learn.out_of_fold_scores(data, _folds(data), out, parallel=5)
    return learn.feature_importance(models, learn.feature_columns(data), spark)


#: Feature sets that :func:`feature_group_comparison` compares, as groups of :func:`plan_features.candidate_features`.
FEATURE_SETS = {
    "sources": ("source_scores",),
    "final": plan_features.FEATURE_GROUPS,
    "final+time": (*plan_features.FEATURE_GROUPS, "session_time", "item_time"),
    "final+vectors": (*plan_features.FEATURE_GROUPS, "embedding_columns"),
}


def feature_group_comparison(spark, data_dir, action: str = "orders", k: int = 20, out_dir: str | None = None):
    """Out-of-fold recall of the ranker with four choices of features, on the same candidates, labels and folds.

    Models learn from sampled candidates and rank all candidates of all sessions, also of those without a correct one.
    Labels that no candidate covers count as missed. A value that a feature group leaves open counts as 0.
    """
    out = _out(spark, "feature_group_comparison", out_dir)
    events = _train(spark, data_dir)
    split = ranker_data.stored_split(events)
    parts = {g: None for groups in FEATURE_SETS.values() for g in groups}
    data = storage.write_table(
        ranker_data.ranker_dataset(events, action, groups=tuple(parts), split=split, everything=True).fillna(0), f"{out}/dataset")
    folds = _folds(data)

    def compared(name):
        columns = plan_features.columns_of_groups(learn.feature_columns(data), FEATURE_SETS[name])
        scores, _ = learn.out_of_fold_scores(
            data.select("session", "aid", "target", "trained", *columns), folds, f"{out}/{name}", parallel=5)
        scored = scores.select("session", F.lit(action).alias("action"), "aid", round9("score").alias("score"))
        recall = metrics.out_of_fold_recall(scored, split[2], k).filter(F.col("action") == action).first()["recall"]
        return name, len(columns), float(recall or 0.0)

    with ThreadPoolExecutor(len(FEATURE_SETS)) as pool:
        rows = list(pool.map(compared, FEATURE_SETS))
    return spark.createDataFrame(rows, "feature_set string, n_features int, recall double")


def score_test_sessions(spark, data_dir, k: int = 20, out_dir: str | None = None):
    """The ``k`` best items per test session and action type, ranked by models learned from the training log.

    Per type, five fold models and their feature list are saved, then loaded to score the test sessions'
    candidates. The scores of all candidates are written beside the models.
    """
    out = _out(spark, "score_test_sessions", out_dir)
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    past, seen, labels = ranker_data.stored_split(train)
    data = storage.write_table(ranker_data.candidates_with_features(past, seen, labels), f"{out}/training")
    candidates = storage.write_table(ranker_data.candidates_with_features(train, test), f"{out}/candidates")
    folds = _folds(data)

    def train_and_score(t):
        learn.out_of_fold_scores(data.filter(F.col("type") == t), folds, f"{out}/models/{t}", parallel=5)
        scores = learn.saved_fold_scores(candidates.filter(F.col("type") == t), f"{out}/models/{t}")
        storage.write_table(scores.select("session", "aid", "score"), f"{out}/scores/type={t}")

    with ThreadPoolExecutor(len(TYPE_NAMES)) as pool:
        list(pool.map(train_and_score, TYPE_NAMES))
    top = top_k_per_group(spark.read.parquet(f"{out}/scores"), ["session", "type"], [F.col("score").desc(), F.col("aid")], k)
    return top.select("session", "type", F.col("rank").cast("int"), "aid", "score")


def sequence_dataset(spark, data_dir, n: int = 1000, seed: int = 42, out_dir: str | None = None):
    """Training and validation sequences of warm events for a next-item model; ``n`` sessions are held out.

    The id maps and the sequences of each split are written.
    """
    out = _out(spark, "sequence_dataset", out_dir)
    events = storage.write_table(prepare.warm_filter(_train(spark, data_dir)), f"{out}/events")
    sessions = storage.write_table(prepare.dense_index(events, "session", "session_idx"), f"{out}/session_map")
    items = storage.write_table(prepare.dense_index(events, "aid", "item_idx"), f"{out}/item_map")
    sequences = prepare.next_item_sequences(prepare.session_holdout(events, n, seed), sessions, items)
    return storage.write_table(sequences, f"{out}/sequences", partition_by="split").select(sequences.columns)


# ---------------------------------------------------------------- streams


def _stream_source(data_dir: str, name: str) -> str:
    """A path pattern for the file stream source that matches the table, file or folder."""
    return tables.table_path(data_dir, name)[:-1] + "[t]"


def ingest_sessions_stream(spark, data_dir, out_dir: str | None = None):
    """Test session lines read as a stream; the kept events once all are processed."""
    out = _out(spark, "ingest_sessions_stream", out_dir)
    return streams.ingest_sessions_stream(
        spark, _stream_source(data_dir, "test_sessions"), f"{out}/events", f"{out}/checkpoint"
    )


def popular_items_stream(spark, data_dir, k: int = 20, out_dir: str | None = None):
    """Daily top items per scope from the training log read as a stream."""
    out = _out(spark, "popular_items_stream", out_dir)
    return streams.popular_items_stream(
        spark, _stream_source(data_dir, "train_events"), f"{out}/counts", f"{out}/checkpoint", k
    )


def live_recommendations(spark, data_dir, k: int = 20, out_dir: str | None = None):
    """Current lists of all sessions in the text log, read as a stream: ``k`` items per action type.

    Neighbours and popular items come from the training log. Started again with the same ``out_dir``, the job goes on where it
    stopped.
    """
    out = _out(spark, "live_recommendations", out_dir)
    storage.checkpoint_root(spark)
    train = _train(spark, data_dir)
    popular = storage.materialize(recommend.popular_by_type(train, 20), spark, "popular_items")
    return streams.live_recommendations(spark, _stream_source(data_dir, "session_lines"), plan_rules.pruned_matrices(train),
                                        popular, out, f"{out}/checkpoint", k)
