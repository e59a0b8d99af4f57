"""Item-to-item co-visitation matrices and next-item transitions.

A matrix is an edge table ``(aid, aid_right, weight)``. All presets share one
plan: keep the wanted types, then each session's 30 latest events (which bounds
the pairs of a session at 870), pair the events of a session with an equi-join
on ``session`` and a residual time condition, count each session's vote once,
and sum the votes per item pair. The pair aggregate is partial before the
shuffle, so a popular item does not gather its raw pairs in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import (
    event_order,
    round9,
    session_window,
    top_k_per_group,
)

DAY_MS = 86_400_000
TWO_WEEKS_MS = 14 * DAY_MS
MAX_SESSION_EVENTS = 30

# Vote of a pair by the later item's type in the carts-orders matrix: click, cart, order.
CARTS_ORDERS_TYPE_WEIGHT = (0.5, 9.0, 0.5)
# Vote of a pair by the type of the later item's latest event: click, cart, order.
LATEST_TYPE_WEIGHT = (1.0, 3.0, 6.0)

# Neighbours kept per item when a matrix is pruned.
TOP_NEIGHBORS = {"carts_orders": 20, "buy2buy": 20, "clicks": 15}


def latest_events(events: DataFrame, types=None, max_events: int = MAX_SESSION_EVENTS) -> DataFrame:
    """The wanted types first, then the ``max_events`` latest of each session."""
    ev = events.select("session", "aid", "ts", "type")
    if types is not None:
        ev = ev.filter(F.col("type").isin(*types))
    rn = F.row_number().over(session_window(desc=True))
    return ev.withColumn("_rn", rn).filter(F.col("_rn") <= max_events).drop("_rn")


def session_pairs(kept: DataFrame, period_ms: int, symmetric: bool = False) -> DataFrame:
    """Every event ``e`` with every event ``r`` of its session where the items differ and
    ``e.ts - r.ts < period_ms``. Any later ``r`` pairs, unless ``symmetric`` bounds the distance both ways."""
    right = kept.select(
        "session",
        F.col("aid").alias("aid_right"),
        F.col("ts").alias("ts_right"),
        F.col("type").alias("type_right"),
    )
    distance = F.col("ts") - F.col("ts_right")
    return kept.join(right, "session").filter(
        (F.col("aid") != F.col("aid_right")) & ((F.abs(distance) if symmetric else distance) < F.lit(period_ms))
    )


def _by_right_type(values) -> F.Column:
    t = F.col("type_right")
    return F.when(t == 0, F.lit(values[0])).when(t == 1, F.lit(values[1])).otherwise(F.lit(values[2]))


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("aid", "aid_right").agg(F.sum("vote").cast("double").alias("weight"))


def covisit_carts_orders(events: DataFrame, period_ms: int = DAY_MS,
                         max_events: int = MAX_SESSION_EVENTS, symmetric: bool = False) -> DataFrame:
    """All types within 24 h; one vote per session and ``(aid, aid_right, type_right)``,
    worth 0.5, 9 or 0.5 by the later item's type."""
    pairs = session_pairs(latest_events(events, None, max_events), period_ms, symmetric)
    votes = pairs.select("session", "aid", "aid_right", "type_right").distinct()
    return _sum_votes(votes.withColumn("vote", _by_right_type(CARTS_ORDERS_TYPE_WEIGHT)))


def covisit_buy2buy(events: DataFrame, period_ms: int = TWO_WEEKS_MS,
                    max_events: int = MAX_SESSION_EVENTS, symmetric: bool = False) -> DataFrame:
    """Carts and orders only, within 14 days; one vote of 1 per session and
    ``(aid, aid_right, type_right)``, so a session can add 2 to a pair."""
    pairs = session_pairs(latest_events(events, (1, 2), max_events), period_ms, symmetric)
    votes = pairs.select("session", "aid", "aid_right", "type_right").distinct()
    return _sum_votes(votes.withColumn("vote", F.lit(1.0)))


def log_time_range(events: DataFrame) -> tuple[int, int]:
    """First and last timestamp of the log: two scalars, both 0 for a log without events."""
    r = events.agg(F.min("ts").alias("t0"), F.max("ts").alias("t1")).first()
    return int(r["t0"] or 0), int(r["t1"] or 0)


def covisit_clicks(events: DataFrame, period_ms: int = DAY_MS,
                   max_events: int = MAX_SESSION_EVENTS, time_range=None, symmetric: bool = False) -> DataFrame:
    """All types within 24 h; one vote per session and pair using the latest qualifying
    ``e.ts``, worth ``1 + 3·(ts - t0)/(t1 - t0)`` so recent pairs weigh up to four times more."""
    t0, t1 = time_range if time_range is not None else log_time_range(events)
    pairs = session_pairs(latest_events(events, None, max_events), period_ms, symmetric)
    latest = pairs.groupBy("session", "aid", "aid_right").agg(F.max("ts").alias("ts"))
    if t1 == t0:
        vote = F.lit(1.0)
    else:
        vote = F.lit(1.0) + F.lit(3.0) * (F.col("ts") - F.lit(t0)) / F.lit(float(t1 - t0))
    return _sum_votes(latest.withColumn("vote", vote))


def covisit_latest_type(events: DataFrame, period_ms: int = DAY_MS,
                        max_events: int = MAX_SESSION_EVENTS) -> DataFrame:
    """One vote per session and pair, worth 1, 3 or 6 by the type of the latest qualifying
    ``r`` in ``(ts, type, aid)`` order."""
    pairs = session_pairs(latest_events(events, None, max_events), period_ms)
    latest = pairs.groupBy("session", "aid", "aid_right").agg(
        F.max_by("type_right", F.struct("ts_right", "type_right")).alias("type_right")
    )
    return _sum_votes(latest.withColumn("vote", _by_right_type(LATEST_TYPE_WEIGHT)))


def top_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` heaviest edges per item, weight rounded to 9 places, ties by smaller aid_right."""
    top = top_k_per_group(edges, "aid", [round9("weight").desc(), F.col("aid_right")], k)
    return top.select("aid", "aid_right", "weight", F.col("rank").cast("int"))


def next_item_transitions(events: DataFrame, k: int = 50) -> DataFrame:
    """Counts of item → next item within a session and UTC day, top ``k`` successors per item."""
    from pyspark.sql import Window

    day = F.floor(F.col("ts") / DAY_MS)
    w = Window.partitionBy("session", "_day").orderBy(*event_order())
    tr = (
        events.withColumn("_day", day)
        .withColumn("aid_next", F.lead("aid").over(w))
        .filter(F.col("aid_next").isNotNull())
    )
    counts = tr.groupBy("aid", "aid_next").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, "aid", [F.col("n").desc(), F.col("aid_next")], k)
    return top.select("aid", "aid_next", "n", F.col("rank").cast("int"))


def covisit_day_matrices(events: DataFrame, period_ms: int = DAY_MS, max_events: int = MAX_SESSION_EVENTS,
                         time_range=None, symmetric: bool = False) -> DataFrame:
    """The carts-orders and clicks matrices from one self-join: ``(aid, aid_right, carts_orders, clicks)``.

    Both keep each session's latest events of all types and pair them within
    the same window, so one join and one aggregate per session and item pair
    serve both: which right types occur gives the carts-orders vote, the latest
    ``e.ts`` the clicks vote. A pair absent from one matrix cannot occur.
    """
    t0, t1 = time_range if time_range is not None else log_time_range(events)
    pairs = session_pairs(latest_events(events, None, max_events), period_ms, symmetric)
    per = pairs.groupBy("session", "aid", "aid_right").agg(
        F.max("ts").alias("ts"),
        *[F.max((F.col("type_right") == t).cast("int")).alias(f"_has{t}") for t in range(3)],
    )
    co_vote = sum(F.lit(w) * F.col(f"_has{t}") for t, w in enumerate(CARTS_ORDERS_TYPE_WEIGHT))
    if t1 == t0:
        clk_vote = F.lit(1.0)
    else:
        clk_vote = F.lit(1.0) + F.lit(3.0) * (F.col("ts") - F.lit(t0)) / F.lit(float(t1 - t0))
    return per.groupBy("aid", "aid_right").agg(
        F.sum(co_vote).cast("double").alias("carts_orders"), F.sum(clk_vote).alias("clicks")
    )


def matrix_edges(events: DataFrame, names=tuple(TOP_NEIGHBORS), symmetric: bool = False) -> DataFrame:
    """All edges of the named matrices in one table ``(matrix, aid, aid_right, weight)``.

    Carts-orders and clicks come from one session self-join when both are asked for.
    """
    names = set(names)
    parts = []
    if {"carts_orders", "clicks"} <= names:
        names -= {"carts_orders", "clicks"}
        both = F.array(*[F.struct(F.lit(n).alias("matrix"), F.col(n).alias("weight")) for n in ("carts_orders", "clicks")])
        parts.append(covisit_day_matrices(events, symmetric=symmetric).select("aid", "aid_right", F.explode(both).alias("_e"))
                     .select("_e.matrix", "aid", "aid_right", "_e.weight"))
    single = {"carts_orders": covisit_carts_orders, "buy2buy": covisit_buy2buy, "clicks": covisit_clicks}
    parts += [single[n](events, symmetric=symmetric).select(F.lit(n).alias("matrix"), "aid", "aid_right", "weight")
              for n in sorted(names)]
    return reduce(DataFrame.unionByName, parts)


def pruned_edges(events: DataFrame, names=tuple(TOP_NEIGHBORS)) -> DataFrame:
    """:func:`top_neighbors` of the named matrices in one table, tagged by ``matrix``."""
    top = top_k_per_group(matrix_edges(events, names), ["aid", "matrix"], [round9("weight").desc(), F.col("aid_right")],
                          max(TOP_NEIGHBORS[n] for n in names))
    kept = reduce(lambda a, b: a | b, [(F.col("matrix") == n) & (F.col("rank") <= TOP_NEIGHBORS[n]) for n in names])
    return top.filter(kept).select("matrix", "aid", "aid_right", "weight", F.col("rank").cast("int"))
