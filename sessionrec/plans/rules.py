"""Rule-based candidate lists: matrices from a log, lists for the sessions to predict.

The co-visitation matrices are built from the training log plus the visible
part of the sessions being predicted; the popularity padding comes from those
sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.operators import covisit
from sessionrec.operators.candidates import merge_candidate_ranks
from sessionrec.operators.recommend import RULES, popular_by_type, rule_recommend
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import unique_events


def pruned_matrices(log: DataFrame, names=("clicks", "carts_orders", "buy2buy")) -> DataFrame:
    """The pruned neighbour lists of the named matrices, ``(matrix, aid, aid_right, weight, rank)``, written once."""
    return materialize(covisit.pruned_edges(log, names), log.sparkSession, "pruned_matrices")


def merged_full_edges(log: DataFrame) -> DataFrame:
    """``(aid, aid_right, co, b2b, clk)``: the three unpruned matrices in one edge table, 0 where absent."""
    day = covisit.covisit_day_matrices(log).select(
        "aid", "aid_right", F.col("carts_orders").alias("co"), F.col("clicks").alias("clk")
    )
    b2b = covisit.covisit_buy2buy(log).select("aid", "aid_right", F.col("weight").alias("b2b"))
    return day.join(b2b, ["aid", "aid_right"], "full_outer").select(
        "aid", "aid_right", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("co", "b2b", "clk")]
    )


def rule_lists(train: DataFrame, events: DataFrame, k: int = 20, types=("clicks", "carts", "orders"),
               neighbors: DataFrame | None = None) -> DataFrame:
    """Rule lists ``(list, session, aid, rank)`` of the named action types for the sessions of ``events``.

    ``train`` is the training log; matrices come from it plus ``events``, unless ``neighbors`` holds those that the rules use.
    """
    rules = {t: RULES[t] for t in types}
    if neighbors is None:
        log = unique_events(train.unionByName(events.select(*train.columns)))
        needed = {m for rule in rules.values() for m, _ in (*rule.votes, *([rule.bonus] if rule.bonus else []))}
        neighbors = pruned_matrices(log, tuple(sorted(needed)))
    return rule_recommend(events, neighbors, popular_by_type(events, 20), rules, k)


def rule_candidates(train: DataFrame, events: DataFrame, k: int = 200) -> DataFrame:
    """One row per distinct ``(session, aid)`` of the three rule lists with their three ranks."""
    lists = materialize(rule_lists(train, events, k), events.sparkSession, "rule_lists")
    return merge_candidate_ranks({t: lists.filter(F.col("list") == t) for t in ("clicks", "carts", "orders")})
