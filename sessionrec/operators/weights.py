"""Session-item interaction weights, all returning ``(session, aid, weight)``.

These are the implicit-feedback inputs of the item-kNN and factor models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import recency
from sessionrec.operators.prepare import with_positions

# Points per action: click, cart, order.
ACTION_POINTS = (10.0, 30.0, 60.0)
# Multipliers of the recency-discounted weight: click, cart, order.
RECENCY_MULTIPLIERS = (1.0, 3.0, 6.0)


def _by_type(values) -> F.Column:
    t = F.col("type")
    return F.when(t == 0, F.lit(values[0])).when(t == 1, F.lit(values[1])).when(t == 2, F.lit(values[2]))


def weights_action(events: DataFrame) -> DataFrame:
    """10 per click, 30 per cart, 60 per order of the pair."""
    return events.groupBy("session", "aid").agg(F.sum(_by_type(ACTION_POINTS)).cast("double").alias("weight"))


def weights_recency(events: DataFrame, a: float = 0.1) -> DataFrame:
    """Sum of ``recency(a)`` of each event's position times 1, 3 or 6 by type."""
    p = with_positions(events)
    term = recency("pos", "n", a) * _by_type(RECENCY_MULTIPLIERS)
    return p.groupBy("session", "aid").agg(F.sum(term).alias("weight"))


def weights_clicks(events: DataFrame) -> DataFrame:
    """Weight 1 for every pair with at least one click."""
    return (
        events.filter(F.col("type") == 0)
        .select("session", "aid")
        .distinct()
        .withColumn("weight", F.lit(1.0))
    )


def weights_orders(events: DataFrame) -> DataFrame:
    """Number of distinct order times of the pair."""
    return (
        events.filter(F.col("type") == 2)
        .groupBy("session", "aid")
        .agg(F.count_distinct("ts").cast("double").alias("weight"))
    )


def weights_action_and_recency(events: DataFrame, a: float = 0.1) -> DataFrame:
    """``(session, aid, action, recency)``: :func:`weights_action` and :func:`weights_recency`
    in one aggregate, so models that use both read one table keyed once."""
    p = with_positions(events)
    term = recency("pos", "n", a) * _by_type(RECENCY_MULTIPLIERS)
    return p.groupBy("session", "aid").agg(
        F.sum(_by_type(ACTION_POINTS)).cast("double").alias("action"),
        F.sum(term).alias("recency"),
    )
