"""Ranker features: per session, per item, per session-item pair and per candidate.

Entity statistics are one ``groupBy`` each with conditional aggregates.
Pairwise features turn a session's anchors (recent or last-by-type items) into
rows, so each candidate meets its anchors through one join on ``session`` and
one join to a merged edge or vector table, then folds back to one row with
conditional aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import calendar_parts, count_distinct_if, count_if, recency, safe_ratio

# Fill value of a cosine that cannot be computed.
MISSING_COSINE = -999.0
# Divisor of the recency weight by type (click, cart, order) in the type-weighted history.
HISTORY_TYPE_DIVISOR = (1.0, 6.0, 3.0)
N_RECENT = 5
EMBEDDING_DIM = 32


def _action_stats(events: DataFrame, key: str, other: str, prefix: str, n_other: str) -> DataFrame:
    from sessionrec.operators.profile import pair_stats, rolled_stats

    s = rolled_stats(pair_stats(events, key, other), key)
    agg = s.select(
        key,
        ((F.col("last_ts") - F.col("first_ts")) / 86_400_000.0).alias("lifetime_days"),
        F.col("n_events").alias("n_actions"),
        F.col("n_other").alias(n_other),
        F.col("mean_type").alias("buys_rate"),
        F.col("uniq_0").alias("uniq_clicks"),
        F.col("uniq_1").alias("uniq_carts"),
        F.col("uniq_2").alias("uniq_orders"),
        F.col("n_0").alias("n_clicks"),
        F.col("n_1").alias("n_carts"),
        F.col("n_2").alias("n_orders"),
    )
    agg = agg.select(
        "*",
        safe_ratio("n_carts", "n_clicks").alias("cart_click_ratio"),
        safe_ratio("n_orders", "n_clicks").alias("order_click_ratio"),
        safe_ratio("n_orders", "n_carts").alias("order_cart_ratio"),
    )
    return agg.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in agg.columns if c != key])


def session_action_features(events: DataFrame) -> DataFrame:
    """13 per-session action statistics, prefixed ``session_``."""
    return _action_stats(events, "session", "aid", "session_", "n_items")


def item_action_features(events: DataFrame) -> DataFrame:
    """The same 13 statistics per item, counting distinct sessions, prefixed ``item_``."""
    return _action_stats(events, "aid", "session", "item_", "n_sessions")


def _time_stats(events: DataFrame, key: str) -> DataFrame:
    p = calendar_parts("ts", "UTC")
    ev = events.select(key, p["hm"].alias("hm"), p["weekday"].alias("wd"), p["hour"].alias("hr"))
    n = F.count(F.lit(1))
    aggs = [
        F.avg(F.col("hm").cast("double")).alias("hm_mean"),
        F.median(F.col("hm").cast("double")).alias("hm_median"),
        F.coalesce(F.stddev_samp(F.col("hm").cast("double")), F.lit(0.0)).alias("hm_std"),
        n.alias("_n"),
    ]
    aggs += [count_if(F.col("wd") == d).alias(f"_wd_{d}") for d in range(7)]
    aggs += [count_if(F.col("hr") == h).alias(f"_hr_{h}") for h in range(24)]
    agg = ev.groupBy(key).agg(*aggs)
    std = F.when(F.col("_n") > 1, F.col("hm_std")).otherwise(F.lit(0.0))
    return agg.select(
        key,
        "hm_mean",
        "hm_median",
        std.alias("hm_std"),
        *[(F.col(f"_wd_{d}") / F.col("_n")).alias(f"wd_{d}") for d in range(7)],
        *[(F.col(f"_hr_{h}") / F.col("_n")).alias(f"hr_{h}") for h in range(24)],
    )


def session_time_features(events: DataFrame) -> DataFrame:
    """34 time-of-activity features per session (UTC)."""
    return _time_stats(events, "session")


def item_time_features(events: DataFrame) -> DataFrame:
    """34 time-of-activity features per item (UTC).

    The median's buffer holds one count per distinct ``hm`` (at most 2,400), so
    a popular item costs no more memory than a rare one.
    """
    return _time_stats(events, "aid")


def item_repeat_features(events: DataFrame) -> DataFrame:
    """Per item and type, sessions that did that action on the item at two or more distinct times."""
    per = events.groupBy("aid", "type", "session").agg(F.count_distinct("ts").alias("c"))
    rep = F.col("c") >= 2
    return per.groupBy("aid").agg(
        count_if(rep & (F.col("type") == 0)).alias("repeat_click_sessions"),
        count_if(rep & (F.col("type") == 1)).alias("repeat_cart_sessions"),
        count_if(rep & (F.col("type") == 2)).alias("repeat_order_sessions"),
    )


def session_item_history(events: DataFrame, a: float = 0.1) -> DataFrame:
    """Per pair: summed recency, the sum with each term divided by 1, 6 or 3 by type, and a flag."""
    from sessionrec.operators.prepare import with_positions

    p = with_positions(events)
    r = recency("pos", "n", a)
    t = F.col("type")
    d = F.when(t == 0, HISTORY_TYPE_DIVISOR[0]).when(t == 1, HISTORY_TYPE_DIVISOR[1]).otherwise(
        HISTORY_TYPE_DIVISOR[2]
    )
    return p.groupBy("session", "aid").agg(
        F.sum(r).alias("hist_recency"), F.sum(r / d).alias("hist_type_weighted")
    ).withColumn("in_history", F.lit(1))


def recent_anchors(events: DataFrame, n: int = N_RECENT) -> DataFrame:
    """Items of each session's last ``n`` events as rows ``(session, slot, anchor)``; slot 0 is the last."""
    w = Window.partitionBy("session").orderBy(F.col("ts").desc(), F.col("type").desc(), F.col("aid").desc())
    return (
        events.withColumn("slot", F.row_number().over(w) - 1)
        .filter(F.col("slot") < n)
        .select("session", F.col("slot").cast("int"), F.col("aid").alias("anchor"))
    )


def recent_items(events: DataFrame, n: int = N_RECENT) -> DataFrame:
    """``recent_0`` (last event's item) … ``recent_{n-1}``, null past the start."""
    a = recent_anchors(events, n)
    return a.groupBy("session").agg(
        *[F.max(F.when(F.col("slot") == i, F.col("anchor"))).alias(f"recent_{i}") for i in range(n)]
    )


LAST_TYPES = ("click", "cart", "order")


def last_item_by_type(events: DataFrame) -> DataFrame:
    """The item of each session's last click, cart and order, or null."""
    ev = F.struct("ts", "type", "aid")
    return events.groupBy("session").agg(
        *[F.max(F.when(F.col("type") == i, ev))["aid"].alias(f"last_{name}") for i, name in enumerate(LAST_TYPES)]
    )


def last_type_anchors(events: DataFrame) -> DataFrame:
    """The last clicked, carted and ordered items as rows ``(session, slot, anchor)``, slot = type code."""
    last = events.groupBy("session", "type").agg(F.max(F.struct("ts", "aid")).alias("l"))
    return last.select("session", F.col("type").cast("int").alias("slot"), F.col("l.aid").alias("anchor"))


def merged_edges(matrices: dict[str, DataFrame]) -> DataFrame:
    """One edge table ``(aid, aid_right, <name>...)`` of several matrices, 0 where an edge is absent.

    The matrices are unioned with a tag and folded by one aggregate, one shuffle
    for all of them.
    """
    u = None
    for name, df in matrices.items():
        e = df.select("aid", "aid_right", F.lit(name).alias("_m"), F.col("weight").cast("double").alias("_w"))
        u = e if u is None else u.unionByName(e)
    return u.groupBy("aid", "aid_right").agg(
        *[F.coalesce(F.sum(F.when(F.col("_m") == n, F.col("_w"))), F.lit(0.0)).alias(n) for n in matrices]
    )


ANCHORS = {"recent": [f"recent_{i}" for i in range(N_RECENT)], "last": [f"last_{t}" for t in LAST_TYPES]}


def session_anchors(events: DataFrame, kinds=tuple(ANCHORS)) -> DataFrame:
    """The items that a session's candidates are compared with: ``(session, slot, anchor)``, slots named as in ``ANCHORS``."""
    rows = {"recent": recent_anchors, "last": last_type_anchors}
    parts = [rows[k](events).select("session", F.element_at(F.array(*[F.lit(s) for s in ANCHORS[k]]), F.col("slot") + 1)
                                    .alias("slot"), "anchor") for k in kinds]
    return reduce(DataFrame.unionByName, parts)


def anchor_edge_features(cands: DataFrame, anchors: DataFrame, edges: DataFrame, names: list[str],
                         kinds=tuple(ANCHORS)) -> DataFrame:
    """Weight of the edge candidate → anchor for every anchor slot and matrix; 0 if absent.

    A candidate meets at most eight anchors; the edge table is joined once for all of them.
    """
    pairs = cands.select("session", "aid").join(anchors, "session").withColumnRenamed("anchor", "aid_right")
    j = pairs.join(edges, ["aid", "aid_right"], "left")
    columns = {f"{n}_{s.removeprefix('recent_')}": (n, s) for k in kinds for n in names for s in ANCHORS[k]}
    feats = j.groupBy("session", "aid").agg(
        *[F.max(F.when(F.col("slot") == s, F.col(n))).alias(c) for c, (n, s) in columns.items()])
    return cands.select("session", "aid").join(feats, ["session", "aid"], "left").fillna(0.0, list(columns))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Item vectors in double scaled to unit norm; null and zero vectors drop."""
    v = vectors.filter(F.col("vector").isNotNull()).select(
        "aid", F.transform("vector", lambda x: x.cast("double")).alias("v")
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    return v.withColumn("_norm", norm).filter(F.col("_norm") > 0).select(
        "aid", F.transform("v", lambda x: x / F.col("_norm")).alias("u")
    )


def dot(a, b) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def anchor_cosine_features(cands: DataFrame, anchors: DataFrame, vectors: DataFrame, kinds=tuple(ANCHORS)) -> DataFrame:
    """Cosine of the candidate's and each anchor's vector; -999 when either is missing or zero."""
    u = unit_vectors(vectors)
    pairs = cands.select("session", "aid").join(anchors, "session")
    j = (
        pairs.join(u, "aid")
        .join(u.select(F.col("aid").alias("anchor"), F.col("u").alias("ua")), "anchor")
        .withColumn("cos", dot("u", "ua"))
    )
    slots = [s for k in kinds for s in ANCHORS[k]]
    feats = j.groupBy("session", "aid").agg(*[F.max(F.when(F.col("slot") == s, F.col("cos"))).alias(f"cos_{s}") for s in slots])
    out = cands.select("session", "aid").join(feats, ["session", "aid"], "left")
    return out.fillna(MISSING_COSINE, [f"cos_{s}" for s in slots])


def embedding_columns(cands: DataFrame, vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One column ``emb_i`` per vector dimension, looked up by item id; null without a vector."""
    cols = [F.col("vector")[i].alias(f"emb_{i}") for i in range(dim)]
    emb = vectors.select("aid", *cols)
    return cands.select("session", "aid").join(emb, "aid", "left").select(
        "session", "aid", *[f"emb_{i}" for i in range(dim)]
    )


def source_score_features(ranks: DataFrame, scores: DataFrame | dict[str, DataFrame],
                          cands: DataFrame | None = None) -> DataFrame:
    """Rule-list ranks and kNN scores per candidate, 999 where a source lacks it.

    ``ranks`` has a column per rule list and ``scores`` one per kNN run, or is a table ``session, aid, score`` for each run.
    All sources are unioned and folded with one aggregate, instead of a chain of outer joins. The rows are those of ``cands`` if given, also the ones that no
    source lists, else every pair that some source lists.
    """
    from sessionrec.operators.candidates import MISSING_RANK

    rank_cols = [c for c in ranks.columns if c.startswith("rank_")]
    if isinstance(scores, DataFrame):
        runs, parts = [c for c in scores.columns if c not in ("session", "aid")], [scores]
    else:
        runs, parts = list(scores), [df.select("session", "aid", F.col("score").alias(n)) for n, df in scores.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, ranks.select("session", "aid", *rank_cols))
    out = every.groupBy("session", "aid").agg(*[F.min(c).cast("int").alias(c) for c in rank_cols], *[F.max(n).alias(n) for n in runs])
    if cands is not None:
        out = cands.select("session", "aid").distinct().join(out, ["session", "aid"], "left")
    fill = {c: MISSING_RANK for c in rank_cols}
    fill.update({n: float(MISSING_RANK) for n in runs})
    return out.fillna(fill)


def entity_features(cands: DataFrame, session_feats: DataFrame, item_feats: DataFrame,
                    item_repeats: DataFrame, hist: DataFrame) -> DataFrame:
    """Session, item, repeat and history statistics on each candidate; 0 where absent."""
    out = (
        cands.select("session", "aid")
        .join(session_feats, "session", "left")
        .join(item_feats, "aid", "left")
        .join(item_repeats, "aid", "left")
        .join(hist, ["session", "aid"], "left")
    )
    feat_cols = [c for c in out.columns if c not in ("session", "aid")]
    return out.fillna(0, feat_cols).fillna(0.0, feat_cols)


def assemble_features(cands: DataFrame, groups: list[DataFrame], sessions: DataFrame | None = None) -> DataFrame:
    """Join feature groups keyed by ``(session, aid)``, ``session`` or ``aid`` to the candidates.

    ``sessions`` restricts the table to a batch of sessions before any join.
    """
    out = cands
    if sessions is not None:
        out = out.join(sessions.select("session"), "session", "left_semi")
    for g in groups:
        keys = [k for k in ("session", "aid") if k in g.columns]
        out = out.join(g, keys, "left")
    return out
