"""Profiles and summaries of the event log: sessions, items, popularity, lengths, drift.

Exact aggregates use one ``groupBy`` each, with conditional aggregates in place
of one pass per condition; the approximate ones use mergeable sketches
(HyperLogLog++, quantile summaries) so they finish in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import (
    TYPE_NAMES,
    calendar_parts,
    count_if,
    safe_ratio,
    top_k_per_group,
)
from sessionrec.operators.prepare import VALID_START_MS
from sessionrec.sources.storage import materialize

SCOPES = TYPE_NAMES + ["all"]


def with_scopes(events: DataFrame) -> DataFrame:
    """Each event once under its type's scope and once under ``'all'``."""
    name = F.when(F.col("type") == 0, "clicks").when(F.col("type") == 1, "carts").otherwise("orders")
    return events.withColumn("scope", F.explode(F.array(name, F.lit("all"))))


def pair_stats(events: DataFrame, key: str, other: str) -> DataFrame:
    """Per ``(key, other)``: first and last ts, events, summed type codes and events per type.

    The first level of every profile: distinct counts per type become plain
    counts of pairs at the second level, so no aggregate needs an ``Expand``
    that copies each event once per distinct column. When the input is
    hash-partitioned by ``key`` (as :func:`unique_events` leaves it), this level
    runs without a shuffle.
    """
    t = F.col("type")
    return events.groupBy(key, other).agg(
        F.min("ts").alias("_min_ts"),
        F.max("ts").alias("_max_ts"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(t).alias("_type_sum"),
        count_if(t == 0).alias("_n0"),
        count_if(t == 1).alias("_n1"),
        count_if(t == 2).alias("_n2"),
    )


def rolled_stats(pairs: DataFrame, key: str) -> DataFrame:
    """Second level of :func:`pair_stats`: per ``key`` first/last ts, events, distinct others,
    mean type code, distinct others per type and events per type."""
    n = F.sum("_n")
    return pairs.groupBy(key).agg(
        F.min("_min_ts").alias("first_ts"),
        F.max("_max_ts").alias("last_ts"),
        n.alias("n_events"),
        F.count(F.lit(1)).alias("n_other"),
        (F.sum("_type_sum") / n).cast("double").alias("mean_type"),
        count_if(F.col("_n0") > 0).alias("uniq_0"),
        count_if(F.col("_n1") > 0).alias("uniq_1"),
        count_if(F.col("_n2") > 0).alias("uniq_2"),
        F.sum("_n0").alias("n_0"),
        F.sum("_n1").alias("n_1"),
        F.sum("_n2").alias("n_2"),
    )


def session_profile(events: DataFrame) -> DataFrame:
    s = rolled_stats(pair_stats(events, "session", "aid"), "session")
    return s.select(
        "session", "first_ts", "last_ts", "n_events",
        F.col("n_other").alias("n_items"), "mean_type",
        F.col("uniq_0").alias("n_click_items"),
        F.col("uniq_1").alias("n_cart_items"),
        F.col("uniq_2").alias("n_order_items"),
    )


def item_profile(events: DataFrame) -> DataFrame:
    s = rolled_stats(pair_stats(events, "aid", "session"), "aid")
    return s.select(
        "aid", "first_ts", "last_ts", "n_events",
        F.col("n_other").alias("n_sessions"), "mean_type",
        F.col("uniq_0").alias("n_click_sessions"),
        F.col("uniq_1").alias("n_cart_sessions"),
        F.col("uniq_2").alias("n_order_sessions"),
    )


def popular_items(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with most events per scope (clicks, carts, orders, all), ties by smaller aid."""
    counts = with_scopes(events).groupBy("scope", "aid").agg(F.count(F.lit(1)).alias("n_events"))
    top = top_k_per_group(counts, "scope", [F.col("n_events").desc(), F.col("aid")], k)
    return top.select("scope", F.col("rank").cast("int"), "aid", "n_events")


def daily_session_stats(events: DataFrame, tz: str = "UTC") -> DataFrame:
    per = events.groupBy("session").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n")
    )
    return (
        per.withColumn("date", calendar_parts("start", tz)["date"])
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg(F.col("n").cast("double")).alias("mean_events"),
            F.avg(((F.col("end") - F.col("start")) / 1000.0)).alias("mean_duration_s"),
        )
    )


def session_lengths(events: DataFrame) -> DataFrame:
    return events.groupBy("session").agg(F.count(F.lit(1)).alias("length"))


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Histogram of session lengths with shares and cumulative shares.

    The histogram has one row per distinct length, bounded by the longest
    session, so its running sum may use a single ordered window.
    """
    hist = session_lengths(events).groupBy("length").agg(F.count(F.lit(1)).alias("sessions"))
    all_rows = Window.partitionBy()
    running = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("sessions").over(all_rows)
    return hist.select(
        "length",
        "sessions",
        (F.col("sessions") / total).alias("share"),
        (F.sum("sessions").over(running) / total).alias("cum_share"),
    )


QUANTILES = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95]


def session_length_quantiles_approx(events: DataFrame, quantiles=QUANTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Quantiles of session length from one mergeable quantile summary.

    The rank error is at most ``N / accuracy``; every result is a length that occurs.
    """
    lengths = session_lengths(events)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    r = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    return r.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("length_q"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.length_q").cast("long").alias("length_q"))


def item_reach_approx(events: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct sessions per item and scope from one mergeable sketch per group, in one pass.

    The sketch keeps the hashes themselves while they are few, so small counts are all but exact; with
    2^14 registers the standard error of large ones is about 0.8%. Repeated rows cannot change a count.
    """
    scoped = with_scopes(events.select("session", "aid", "type")).select("aid", "scope", "session")
    sketch = F.hll_sketch_agg("session", F.lit(log_registers))
    return scoped.groupBy("aid", "scope").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_sessions"))


def item_reach_exact(events: DataFrame) -> DataFrame:
    """``aid, scope, sessions``: distinct sessions per item for each action type and for all; no rows of 0.

    One row per session and item first, so repeats are folded before an item's rows meet.
    """
    per = events.groupBy("session", "aid").agg(
        *[F.max((F.col("type") == code).cast("long")).alias(name) for code, name in enumerate(TYPE_NAMES)],
        F.lit(1).cast("long").alias("all"))
    scopes = (*TYPE_NAMES, "all")
    sums = per.groupBy("aid").agg(*[F.sum(s).alias(s) for s in scopes])
    each = F.array(*[F.struct(F.lit(s).alias("scope"), F.col(s).alias("sessions")) for s in scopes])
    return sums.select("aid", F.explode(each).alias("_r")).select("aid", "_r.scope", "_r.sessions").filter("sessions > 0")


def type_reach_summary(events: DataFrame) -> DataFrame:
    per_item = events.groupBy("type", "aid").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("session").alias("s")
    )
    return per_item.groupBy("type").agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_items"),
        F.avg(F.col("s").cast("double")).alias("mean_sessions_per_item"),
        F.median(F.col("s").cast("double")).alias("median_sessions_per_item"),
    )


def catalog_overlap(train: DataFrame, test: DataFrame, rare_below: int = 5,
                    warm_sessions: int = 5) -> DataFrame:
    """How the test items overlap the training catalogue, in one row."""
    tr = train.groupBy("aid").agg(
        F.count_distinct("session").alias("n_sessions"),
        F.max(F.col("type").isin(1, 2).cast("int")).alias("buy"),
    ).withColumn("in_train", F.lit(True))
    te = test.select("aid").distinct().withColumn("in_test", F.lit(True))
    j = tr.join(te, "aid", "full_outer")
    in_tr = F.coalesce(F.col("in_train"), F.lit(False))
    in_te = F.coalesce(F.col("in_test"), F.lit(False))
    sessions = F.coalesce(F.col("n_sessions"), F.lit(0))
    warm = (sessions >= warm_sessions) & (F.coalesce(F.col("buy"), F.lit(0)) == 1)
    return j.agg(
        count_if(in_tr).alias("train_items"),
        count_if(in_te).alias("test_items"),
        count_if(in_tr & in_te).alias("both_items"),
        count_if(in_tr | in_te).alias("either_items"),
        count_if(in_te & (sessions < rare_below)).alias("test_rare"),
        count_if(in_te & warm).alias("test_warm"),
    )


def ordered_counts(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, value, n, part``: how often each value occurs per group, written in order of groups and values.

    ``part`` numbers the ranges that the rows were dealt to, so a group with many values spreads over several.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()),
                       values.sparkSession, "ordered_counts")


def nearest_rank(counts: DataFrame, keys: list[str], value: str, share: float) -> DataFrame:
    """``keys, value``: per group the smallest value with at least ``share`` of all values at or below it.

    ``counts`` comes from :func:`ordered_counts`. Totals per range tell which one holds the wanted value, and only that
    one is sorted.
    """
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "part").agg(F.sum("n").alias("_in")).withColumn("_all", F.sum("_in").over(group)).withColumn(
        "_before", F.sum("_in").over(group.orderBy("part")) - F.col("_in"))
    holding = ranges.filter(((F.col("_before") + F.col("_in")) / F.col("_all") >= share) & (F.col("_before") / F.col("_all") < share))
    upto = F.col("_before") + F.sum("n").over(group.orderBy(value))
    return counts.join(holding, [*keys, "part"]).withColumn("_upto", upto).filter(F.col("_upto") / F.col("_all") >= share).groupBy(
        *keys).agg(F.min(value).alias(value))


def feature_drift(features: DataFrame, side: F.Column, bins: int = 20,
                  upper_pct: float = 0.95) -> DataFrame:
    """Binned shares of every numeric feature per side, below each side's ``upper_pct`` percentile.

    ``features`` has one row per entity; ``side`` labels each row. The percentile is the nearest-rank one. Everything is
    computed from how often each value occurs, so the features are read once.
    """
    num = [c for c, t in features.dtypes if c != "session" and t in ("bigint", "int", "double", "float")]
    values = features.select(
        side.alias("side"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in num])).alias("kv"),
    ).select("side", "kv.feature", "kv.value").filter(F.col("value").isNotNull())
    keys = ["feature", "side"]
    counts = ordered_counts(values, keys, "value")
    cut = nearest_rank(counts, keys, "value", upper_pct).withColumnRenamed("value", "p")
    kept = counts.join(cut, keys).filter(F.col("value") <= F.col("p"))
    totals = kept.groupBy(*keys).agg(F.sum("n").alias("total"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    both = Window.partitionBy("feature")
    totals = totals.withColumn("lo", F.min("lo").over(both)).withColumn("hi", F.max("hi").over(both))
    width = (F.col("hi") - F.col("lo")) / bins
    spread = F.col("hi") > F.col("lo")
    place = F.when(spread, F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))).otherwise(0)
    found = kept.join(totals, keys).groupBy(*keys, place.cast("int").alias("bin")).agg(F.sum("n").alias("c"))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.when(spread, bins - 1).otherwise(0))))
    return grid.join(found, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.when(spread, width).otherwise(0.0)).alias("lo_edge"),
        safe_ratio(F.coalesce(F.col("c"), F.lit(0)), "total").alias("share"),
    )


def session_sides(events: DataFrame, split_ts: int = VALID_START_MS) -> DataFrame:
    """Side ``'a'`` for sessions that start before ``split_ts``, ``'b'`` for the others."""
    return events.groupBy("session").agg(
        F.when(F.min("ts") < F.lit(split_ts), "a").otherwise("b").alias("side")
    )
