"""Evaluation: hits per session, weighted recall, ranker recalls, ranking and classifier
metrics, and diagnostics of submissions.

Per-session quantities use bounded arrays (a list of at most k predictions and
its labels); totals are plain aggregates, so nothing gathers a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import RECALL_WEIGHTS, TYPE_NAMES, count_if, round9, safe_ratio, top_k_per_group


def pooled_lists(lists: DataFrame, keys=("session", "type")) -> DataFrame:
    """Pool several item lists of one key into one distinct array ``pred``."""
    return lists.groupBy(*keys).agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("pred"))


def label_sets(labels: DataFrame, key: str = "type") -> DataFrame:
    """Distinct label items per ``(session, type)`` as ``labels``; empty lists drop."""
    return labels.select(
        "session", F.col("type").alias(key), F.array_distinct("ground_truth").alias("labels")
    ).filter(F.size("labels") > 0)


def input_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Sessions with a non-empty events list."""
    return raw_sessions.filter(F.size("events") > 0).select("session").distinct()


def session_hits(pred_lists: DataFrame, labels: DataFrame, sessions: DataFrame, k: int = 20) -> DataFrame:
    """Per session and type: distinct correct items, ``gt_count = min(k, labels)`` and
    distinct predictions. ``pred_lists`` holds ``items`` already cut to the first k.

    Only sessions in ``sessions`` count; a missing list is empty.
    """
    keys = ["session", "type"]
    pred = pooled_lists(pred_lists, keys).join(sessions, "session", "left_semi")
    lab = labels.select(
        "session", "type", F.array_distinct("ground_truth").alias("labels")
    ).join(sessions, "session", "left_semi")
    j = pred.join(lab, keys, "full_outer")
    p = F.coalesce(F.col("pred"), F.array().cast("array<bigint>"))
    lset = F.coalesce(F.col("labels"), F.array().cast("array<bigint>"))
    return j.select(
        *keys,
        F.size(F.array_intersect(p, lset)).cast("int").alias("hits"),
        F.least(F.lit(k), F.size(lset)).cast("int").alias("gt_count"),
        F.size(p).cast("int").alias("n_pred"),
    )


def _type_grid(df: DataFrame, group: list, type_col: str = "type") -> DataFrame:
    types = F.explode(F.array(*[F.lit(t) for t in TYPE_NAMES])).alias(type_col)
    if group:
        return df.select(*group).distinct().select(*group, types)
    return df.sparkSession.range(1).select(types)


def _with_total(per: DataFrame, group: list, type_col: str = "type") -> DataFrame:
    w = sum(F.when(F.col(type_col) == t, F.lit(wt)).otherwise(0.0) for t, wt in RECALL_WEIGHTS.items())
    total = per.groupBy(*group).agg(F.sum(F.col("recall") * w).alias("recall")).withColumn(
        type_col, F.lit("total")
    )
    return per.unionByName(total.select(*group, type_col, "recall"))


def recall_by_type(hits: DataFrame) -> DataFrame:
    """Per type ``Σ hits / Σ gt_count`` (0 without labels), plus ``'total'``
    = 0.1·clicks + 0.3·carts + 0.6·orders."""
    agg = hits.groupBy("type").agg(F.sum("hits").alias("h"), F.sum("gt_count").alias("g"))
    per = _type_grid(hits, []).join(agg, "type", "left").select(
        "type", safe_ratio(F.coalesce(F.col("h"), F.lit(0)), F.col("g")).alias("recall")
    )
    return _with_total(per, [])


def weighted_recall(pred_lists: DataFrame, labels: DataFrame, sessions: DataFrame, k: int = 20) -> DataFrame:
    """Recall per source and type, and the weighted total, of ``(source, session, type, items)``.

    The denominator of a type does not depend on the source (every labelled
    session with input counts), so labels are aggregated once and never
    replicated per source.
    """
    pred = pooled_lists(pred_lists, ("source", "session", "type")).join(sessions, "session", "left_semi")
    lab = label_sets(labels).join(sessions, "session", "left_semi")
    num = pred.join(lab, ["session", "type"]).groupBy("source", "type").agg(
        F.sum(F.size(F.array_intersect("pred", "labels"))).alias("h")
    )
    den = lab.groupBy("type").agg(F.sum(F.least(F.lit(k), F.size("labels"))).alias("g"))
    per = (
        _type_grid(pred_lists, ["source"])
        .join(num, ["source", "type"], "left")
        .join(F.broadcast(den), "type", "left")
        .select("source", "type", safe_ratio(F.coalesce(F.col("h"), F.lit(0)), F.col("g")).alias("recall"))
    )
    return _with_total(per, ["source"])


def mean_fold_score(scores: DataFrame, folds: int = 5) -> DataFrame:
    """``n_folds`` present and their mean ``score`` (null when none) per ranker row."""
    cols = [F.col(f"scores_fold{i}") for i in range(folds)]
    n = sum(F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols)
    s = sum(F.coalesce(c, F.lit(0.0)) for c in cols)
    return scores.withColumn("n_folds", n.cast("int")).withColumn(
        "score", F.when(F.col("n_folds") > 0, s / F.col("n_folds"))
    )


def scored_candidates(scores: DataFrame, labels: DataFrame | None = None, folds: int = 5,
                      rounded: bool = True) -> DataFrame:
    """``session, action, aid, score`` (mean fold score; rows with none drop), with ``target`` when
    labels are given. Scores to rank by are rounded to 9 places, so that ties do not depend on summation order;
    probabilities are not."""
    s = mean_fold_score(scores.dropDuplicates(["session", "action", "aid"]), folds)
    s = s.filter(F.col("n_folds") > 0).select(
        "session", "action", "aid", (round9("score") if rounded else F.col("score")).alias("score"))
    if labels is not None:
        from sessionrec.operators.candidates import label_candidates

        s = label_candidates(s, labels, key="action")
    return s


def ranked(scored: DataFrame, k: int | None = None) -> DataFrame:
    """Number candidates per session and action by score desc, aid asc."""
    order = [F.col("score").desc(), F.col("aid")]
    if k is not None:
        return top_k_per_group(scored, ["session", "action"], order, k)
    w = Window.partitionBy("session", "action").orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w))


def ranker_session_recall(scored: DataFrame, k: int = 20) -> DataFrame:
    """Per session and action: ``hits`` among the first k and ``pos`` (positive candidates)."""
    r = ranked(scored)
    return r.groupBy("session", "action").agg(
        F.sum(F.when(F.col("rank") <= k, F.col("target")).otherwise(0)).alias("hits"),
        F.sum("target").alias("pos"),
    ).filter(F.col("pos") > 0)


def ranker_recall_macro(scored: DataFrame, k: int = 20) -> DataFrame:
    per = ranker_session_recall(scored, k)
    return per.groupBy("action").agg(
        F.avg(F.col("hits") / F.least(F.lit(k), F.col("pos"))).alias("recall"),
        F.count(F.lit(1)).alias("sessions"),
    )


def ranker_recall_micro(scored: DataFrame, k: int = 20) -> DataFrame:
    per = ranker_session_recall(scored, k)
    return per.groupBy("action").agg(
        (F.sum("hits") / F.sum(F.least(F.lit(k), F.col("pos")))).alias("recall"),
        F.count(F.lit(1)).alias("sessions"),
    )


def out_of_fold_recall(scored: DataFrame, labels: DataFrame, k: int = 20) -> DataFrame:
    """Recall of the top k per session against the full labels, per action and in total."""
    top = ranked(scored, k).groupBy("session", "action").agg(F.collect_set("aid").alias("pred"))
    lab = label_sets(labels, "action")
    j = top.join(lab, ["session", "action"])
    per = j.groupBy("action").agg(
        F.sum(F.size(F.array_intersect("pred", "labels"))).alias("h"),
        F.sum(F.least(F.lit(k), F.size("labels"))).alias("g"),
    )
    rec = _type_grid(scored, [], "action").join(per, "action", "left").select(
        "action", safe_ratio(F.coalesce("h", F.lit(0)), "g").alias("recall")
    )
    return _with_total(rec, [], "action")


def ranking_metrics(scored: DataFrame, labels: DataFrame, ks=(4, 12, 60), map_k: int = 20) -> DataFrame:
    """Mean hit, precision and recall at each k and MAP@map_k over sessions with a ranking
    and labels, per action, in long form ``(action, metric, k, value)``."""
    lab = label_sets(labels, "action")
    r = ranked(scored, max(max(ks), map_k)).join(lab, ["session", "action"])
    rel = F.array_contains("labels", F.col("aid")).cast("int")
    w = Window.partitionBy("session", "action").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("rel", rel).withColumn("cum", F.sum("rel").over(w))
    aggs = [F.sum(F.when(F.col("rank") <= k, F.col("rel")).otherwise(0)).alias(f"h{k}") for k in ks]
    aggs.append(F.sum(F.when(F.col("rank") <= map_k, F.col("rel") * F.col("cum") / F.col("rank")).otherwise(0.0))
                .alias("ap"))
    aggs.append(F.first(F.size("labels")).alias("nl"))
    per = r.groupBy("session", "action").agg(*aggs)
    rows = []
    for k in ks:
        rows += [
            F.struct(F.lit("hit").alias("metric"), F.lit(k).alias("k"), (F.col(f"h{k}") > 0).cast("double").alias("v")),
            F.struct(F.lit("precision").alias("metric"), F.lit(k).alias("k"), (F.col(f"h{k}") / F.lit(k)).alias("v")),
            F.struct(F.lit("recall").alias("metric"), F.lit(k).alias("k"), (F.col(f"h{k}") / F.col("nl")).alias("v")),
        ]
    rows.append(F.struct(F.lit("map").alias("metric"), F.lit(map_k).alias("k"),
                         (F.col("ap") / F.least(F.lit(map_k), F.col("nl"))).alias("v")))
    long = per.select("action", F.explode(F.array(*rows)).alias("m")).select("action", "m.metric", "m.k", "m.v")
    return long.groupBy("action", "metric", "k").agg(F.avg("v").alias("value")).select(
        "action", "metric", F.col("k").cast("int"), "value"
    )


def classifier_metrics(scored: DataFrame, buckets: int = 4096) -> DataFrame:
    """AUC (ties count one half) and log loss of ``score`` as the probability of ``target``.

    AUC sums, for each positive, the negatives scored below it. Counts are taken
    per distinct score; the running count of negatives is split into score
    buckets (a small table of bucket totals gives each bucket's offset), so no
    single task orders all scores of an action.
    """
    eps = 1e-15
    q = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    t = F.col("target")
    ll = -(t * F.log(q) + (1 - t) * F.log(1 - q))
    base = scored.groupBy("action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("positives"),
        F.avg(ll).alias("logloss"),
    )
    per_score = scored.groupBy("action", "score").agg(
        F.sum("target").alias("pc"), F.sum(1 - t).alias("nc")
    ).withColumn("_b", F.least(F.floor(F.greatest(F.col("score"), F.lit(0.0)) * buckets), F.lit(buckets - 1)).cast("int"))
    btot = per_score.groupBy("action", "_b").agg(F.sum("nc").alias("bn"))
    boff = btot.select(
        "action", "_b",
        F.coalesce(F.sum("bn").over(Window.partitionBy("action").orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
    )
    w = Window.partitionBy("action", "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = per_score.join(F.broadcast(boff), ["action", "_b"]).withColumn(
        "nb", F.col("off") + F.coalesce(F.sum("nc").over(w), F.lit(0))
    )
    auc_num = below.groupBy("action").agg(
        F.sum(F.col("pc") * (F.col("nb") + 0.5 * F.col("nc"))).alias("num")
    )
    out = base.join(auc_num, "action", "left")
    neg = F.col("rows") - F.col("positives")
    return out.select(
        "action",
        "rows",
        "positives",
        F.when((F.col("positives") > 0) & (neg > 0), F.col("num") / F.col("positives") / neg).alias("auc"),
        "logloss",
    )


def candidate_hit_rate(cands: DataFrame, labels: DataFrame) -> DataFrame:
    """Per scope (each source and ``'union'``) and type: sessions with candidates, sessions
    with a correct one, labelled sessions, both hit rates, rows and positives.

    ``cands`` is ``(source, session, type, aid)``.
    """
    from sessionrec.operators.candidates import label_candidates

    c = cands.select(F.col("source").alias("scope"), "session", "type", "aid").distinct()
    u = cands.select(F.lit("union").alias("scope"), "session", "type", "aid").distinct()
    lab = label_candidates(c.unionByName(u), labels)
    per = lab.groupBy("scope", "type", "session").agg(F.max("target").alias("hit"), F.count(F.lit(1)).alias("n"),
                                                      F.sum("target").alias("p"))
    agg = per.groupBy("scope", "type").agg(
        F.count(F.lit(1)).alias("cand_sessions"),
        F.sum("hit").cast("long").alias("hit_sessions"),
        F.sum("n").cast("long").alias("rows"),
        F.sum("p").cast("long").alias("positives"),
    )
    labelled = labels.filter(F.size("ground_truth") > 0).groupBy("type").agg(
        F.count_distinct("session").alias("labelled_sessions")
    )
    return agg.join(F.broadcast(labelled), "type", "left").select(
        "scope",
        "type",
        "cand_sessions",
        "hit_sessions",
        F.coalesce(F.col("labelled_sessions"), F.lit(0)).cast("long").alias("labelled_sessions"),
        safe_ratio("hit_sessions", "cand_sessions").alias("hit_rate_cand"),
        safe_ratio("hit_sessions", "labelled_sessions").alias("hit_rate_label"),
        "rows",
        "positives",
    )


def history_recall_ceiling(history: DataFrame, pred_lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Recall reachable from history alone and from history plus predictions, per type.

    ``history`` is ``(session, aid)``; ``pred_lists`` is ``(session, type, items)``.
    The denominator of a session is ``min(labels, distinct items offered)``.
    """
    h = history.groupBy("session").agg(F.collect_set("aid").alias("hist"))
    pred = pooled_lists(pred_lists)
    lab = label_sets(labels).join(h, "session")
    j = lab.join(pred, ["session", "type"], "left")
    hp = F.array_union("hist", F.coalesce(F.col("pred"), F.array().cast("array<bigint>")))
    per = j.select(
        "type",
        F.size(F.array_intersect("labels", "hist")).alias("hh"),
        F.least(F.size("labels"), F.size("hist")).alias("gh"),
        F.size(F.array_intersect("labels", hp)).alias("hhp"),
        F.least(F.size("labels"), F.size(hp)).alias("ghp"),
    )
    agg = per.groupBy("type").agg(*[F.sum(c).alias(c) for c in ("hh", "gh", "hhp", "ghp")])
    return _type_grid(history, []).join(agg, "type", "left").select(
        "type",
        safe_ratio(F.coalesce("hh", F.lit(0)), "gh").alias("recall_history"),
        safe_ratio(F.coalesce("hhp", F.lit(0)), "ghp").alias("recall_history_plus_pred"),
    )


def labels_in_history_rate(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per session: history length, distinct future carted/ordered items and the share seen."""
    h = events.groupBy("session").agg(F.count(F.lit(1)).alias("length"), F.collect_set("aid").alias("hist"))
    fut = labels.filter(F.col("type").isin("carts", "orders")).select(
        "session", F.explode("ground_truth").alias("aid")
    ).groupBy("session").agg(F.collect_set("aid").alias("future"))
    j = h.join(fut, "session").filter(F.size("future") > 0)
    return j.select(
        "session",
        F.col("length").cast("long"),
        F.size("future").cast("long").alias("n_future"),
        F.size(F.array_intersect("future", "hist")).cast("long").alias("n_seen"),
    ).withColumn("share", F.col("n_seen") / F.col("n_future"))


def repeat_cart_analysis(train: DataFrame, test: DataFrame, labels: DataFrame,
                         cart_lists: DataFrame) -> DataFrame:
    """Per item carted in a test session: carting sessions, re-carting sessions (carted
    and in the session's carts label), those whose carts prediction has it, and the
    item's past repeat-cart sessions in training."""
    past = (
        train.filter(F.col("type") == 1)
        .groupBy("aid", "session")
        .agg(F.count_distinct("ts").alias("c"))
        .groupBy("aid")
        .agg(count_if(F.col("c") >= 2).alias("past_repeat_sessions"))
    )
    carted = test.filter(F.col("type") == 1).select("session", "aid").distinct()
    lab = labels.filter(F.col("type") == "carts").select("session", F.explode("ground_truth").alias("aid")) \
        .distinct().withColumn("in_label", F.lit(1))
    pred = cart_lists.select("session", F.explode("items").alias("aid")).distinct().withColumn("in_pred", F.lit(1))
    j = carted.join(lab, ["session", "aid"], "left").join(pred, ["session", "aid"], "left")
    recart = F.col("in_label").isNotNull()
    per = j.groupBy("aid").agg(
        F.count(F.lit(1)).alias("carted_sessions"),
        count_if(recart).alias("recart_sessions"),
        count_if(recart & F.col("in_pred").isNotNull()).alias("recart_in_pred"),
    )
    return per.join(past, "aid", "left").select(
        "aid", "carted_sessions", "recart_sessions", "recart_in_pred",
        F.coalesce(F.col("past_repeat_sessions"), F.lit(0)).cast("long").alias("past_repeat_sessions"),
    )


def length_bucket(n) -> F.Column:
    n = F.col(n) if isinstance(n, str) else n
    return (
        F.when(n <= 1, "1").when(n == 2, "2").when(n <= 4, "3-4").when(n <= 9, "5-9")
        .when(n <= 19, "10-19").otherwise("20+")
    )


def error_breakdown(hits: DataFrame, lengths: DataFrame) -> DataFrame:
    """Hit and missed sessions, mean miss share and recall per type and session-length bucket."""
    j = hits.filter(F.col("gt_count") > 0).join(lengths, "session", "left").withColumn(
        "bucket", length_bucket(F.coalesce(F.col("length"), F.lit(0)))
    )
    return j.groupBy("type", "bucket").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("hits") > 0).alias("hit_sessions"),
        count_if(F.col("hits") == 0).alias("missed_sessions"),
        F.avg(1 - F.col("hits") / F.col("gt_count")).alias("mean_miss"),
        (F.sum("hits") / F.sum("gt_count")).alias("recall"),
    )


def list_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per session and type with items in ``a``: distinct items of a, those also in b, share."""
    pa = pooled_lists(a).withColumnRenamed("pred", "la").filter(F.size("la") > 0)
    pb = pooled_lists(b).withColumnRenamed("pred", "lb")
    j = pa.join(pb, ["session", "type"], "left")
    common = F.size(F.array_intersect("la", F.coalesce(F.col("lb"), F.array().cast("array<bigint>"))))
    return j.select(
        "session", "type", F.size("la").cast("int").alias("n_a"), common.cast("int").alias("n_common")
    ).withColumn("share", F.col("n_common") / F.col("n_a"))


def compare_recall(recommended: DataFrame, labels: DataFrame, methods: list[str], k: int = 20) -> DataFrame:
    """``method, type, recall`` for each method and action type, and their weighted ``total``.

    ``recommended`` is ``method, type, session, rank, aid``. Hits are distinct labelled items among the first ``k``; a
    session asks for at most ``k`` of its labels. A type without labels has recall 0.
    """
    asked = labels.groupBy("type").agg(F.sum(F.least(F.lit(k), F.size(F.array_distinct("ground_truth")))).alias("gt"))
    wanted = labels.select("session", "type", F.explode("ground_truth").alias("aid")).distinct()
    listed = recommended.filter(F.col("rank") <= k).select("method", "type", "session", "aid").distinct()
    hits = listed.join(wanted, ["session", "type", "aid"], "left_semi").groupBy("method", "type").agg(F.count("*").alias("hits"))
    grid = labels.sparkSession.createDataFrame(
        [(m, t, w) for m in methods for t, w in RECALL_WEIGHTS.items()], "method string, type string, weight double")
    recall = grid.join(asked, "type", "left").join(hits, ["method", "type"], "left").select(
        "method", "type", "weight", F.coalesce(F.try_divide("hits", "gt"), F.lit(0.0)).alias("recall"))
    total = recall.groupBy("method").agg(F.sum(F.col("weight") * F.col("recall")).alias("recall"))
    return recall.drop("weight").unionByName(total.select("method", F.lit("total").alias("type"), "recall"))


def compare_candidate_sources(candidates: DataFrame, labels: DataFrame, unions: dict[str, tuple[str, ...]]) -> DataFrame:
    """How well each union of candidate sources covers the labels, and how many candidates it takes, per action type.

    ``candidates`` is ``source, session, aid``; ``unions`` names the sources that each compared union pools. An item that
    several sources list counts once. ``labelled_sessions`` are the sessions of ``labels``, ``hit_sessions`` those with a label
    among their candidates; ``n_candidates`` and ``positives`` count the hit sessions' candidates and the labels among them.
    Each session's candidates are counted once for all unions and types.
    """
    from sessionrec.operators.candidates import label_items

    names = list(unions)
    listed = candidates.groupBy("session", "aid").agg(F.collect_set("source").alias("_sources")).select("session", "aid", *[
        F.arrays_overlap("_sources", F.array(*[F.lit(s) for s in unions[name]])).cast("int").alias(f"_in{i}")
        for i, name in enumerate(names)])
    sizes = listed.groupBy("session").agg(*[F.sum(f"_in{i}").alias(f"_size{i}") for i in range(len(names))])
    found = label_items(labels).join(listed, ["session", "aid"], "left").groupBy("session", "type").agg(
        *[F.coalesce(F.sum(f"_in{i}"), F.lit(0)).alias(f"_found{i}") for i in range(len(names))])
    per = found.join(sizes, "session", "left").select("type", F.explode(F.array(*[
        F.struct(F.lit(name).alias("sources"), F.col(f"_found{i}").alias("found"), F.col(f"_size{i}").alias("size"))
        for i, name in enumerate(names)])).alias("u")).select("type", "u.*")
    hit = F.col("found") > 0
    totals = per.groupBy("sources", "type").agg(
        F.count(F.lit(1)).alias("labelled_sessions"), count_if(hit).alias("hit_sessions"),
        F.sum(F.when(hit, F.col("size"))).alias("n_candidates"), F.sum("found").alias("positives"))
    grid = labels.sparkSession.createDataFrame([(n, t) for n in names for t in TYPE_NAMES], "sources string, type string")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("labelled_sessions", "hit_sessions", "n_candidates", "positives")}
    return grid.join(totals, ["sources", "type"], "left").select(
        "sources", "type", counts["labelled_sessions"], counts["hit_sessions"],
        safe_ratio("hit_sessions", "labelled_sessions").alias("hit_rate"), counts["n_candidates"], counts["positives"])
