"""Candidate generators: ranked item lists per session, ``(session, aid, rank)``.

The rule recommenders are written as joins, aggregates and windows keyed by
session: a session's history, its neighbour votes and the popularity padding
are three tiers that one final ``row_number`` orders. No per-session Python
runs; a session's work is bounded by its length times the neighbour-list size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import recency, round9, top_k_per_group
from sessionrec.operators.prepare import with_positions
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import TASK_ITEMS, in_parts

# Multiplier of an event's recency weight by its type (click, cart, order) in the rule scores.
RULE_TYPE_MULTIPLIER = (0.5, 9.0, 0.5)
# Bonus per appearance of an item in a neighbour list, in long sessions.
NEIGHBOR_BONUS = 0.1


@dataclass(frozen=True)
class RuleSpec:
    """How one action type's rule list is built.

    ``a``: start exponent of the recency weights. ``bonus``: the matrix whose
    lists add a bonus in long sessions, and which of the session's items seed it.
    ``votes``: ordered ``(matrix, seeds)``. ``popular``: the type code whose most frequent items pad the list.
    """

    a: float
    bonus: tuple | None
    votes: tuple
    popular: int


#: Items that can seed a rule, by the type codes of their events.
SEEDS = {"all": (0, 1, 2), "early": (0, 1), "buy": (1, 2)}

RULES = {
    "clicks": RuleSpec(a=0.1, bonus=None, votes=(("clicks", "all"),), popular=0),
    "carts": RuleSpec(a=0.5, bonus=("carts_orders", "early"),
                      votes=(("clicks", "all"), ("carts_orders", "all")), popular=1),
    "orders": RuleSpec(a=0.5, bonus=("buy2buy", "buy"),
                       votes=(("carts_orders", "all"), ("buy2buy", "buy")), popular=2),
}


def session_items(events: DataFrame, exponents) -> DataFrame:
    """One row per session and item, with all that the rules ask of a session's own events.

    ``first_pos`` is the item's first position, ``all_idx`` its place among the session's items from the latest on
    (from 0), ``early_idx`` and ``buy_idx`` the same among items clicked or carted, and among items carted or ordered
    (null for others). ``n_items`` counts the session's items. ``score_<i>`` is the weighted sum over the item's events
    for each start exponent of ``exponents``.
    """
    multiplier = F.when(F.col("type") == 0, RULE_TYPE_MULTIPLIER[0]).when(
        F.col("type") == 1, RULE_TYPE_MULTIPLIER[1]).otherwise(RULE_TYPE_MULTIPLIER[2])
    last = {name: F.max(F.when(F.col("type").isin(*types), F.col("pos"))) for name, types in SEEDS.items()}
    items = with_positions(events).groupBy("session", "aid").agg(
        F.min("pos").alias("first_pos"), *[at.alias(f"_{name}") for name, at in last.items()],
        *[F.sum(recency("pos", "n", a, single=2.0 ** a - 1.0) * multiplier).alias(f"score_{i}") for i, a in enumerate(exponents)])

    def place(name: str):
        order = Window.partitionBy("session").orderBy(F.col(f"_{name}").desc_nulls_last())
        return F.when(F.col(f"_{name}").isNotNull(), F.row_number().over(order) - 1).alias(f"{name}_idx")

    return items.select("session", "aid", "first_pos", *[c for c in items.columns if c.startswith("score_")],
                        *[place(name) for name in SEEDS], F.count(F.lit(1)).over(Window.partitionBy("session")).alias("n_items"))


def rule_recommend(events: DataFrame, neighbors: DataFrame, popular: DataFrame, rules: dict[str, RuleSpec],
                   k: int = 20) -> DataFrame:
    """Rule lists ``(list, session, aid, rank)`` of every session of ``events``, for all of ``rules`` at once.

    ``neighbors`` holds the pruned matrices ``(matrix, aid, aid_right, rank)``; ``popular`` is ``(type, rank, aid)`` with the
    padding items per type code.

    Long session (at least ``k`` distinct items): ``Σ recency(a)·m[type]`` per
    item plus ``NEIGHBOR_BONUS`` per appearance in the bonus matrix's lists of
    the seed items; top ``k``, ties by first insertion. Short session: its
    history latest first, then the ``k`` most-voted neighbours (taken before
    history items are removed), then popular items not yet listed; cut at ``k``.

    The session's items are computed once, meet the neighbour lists of all matrices in one join, and one aggregate and
    one window order all lists.
    """
    exponents = sorted({r.a for r in rules.values()})
    items = materialize(session_items(events, exponents), events.sparkSession, "session_items").withColumn(
        "long", F.col("n_items") >= k)

    def use(name: str, order: int, seeds: str, long: bool):
        idx = F.col(f"{seeds}_idx")
        return F.when((F.col("long") == long) & idx.isNotNull(), F.struct(
            F.lit(name).alias("list"), F.lit(order).alias("m"), idx.alias("seed_idx")))

    uses: dict[str, list] = {}
    for name, rule in rules.items():
        if rule.bonus:
            uses.setdefault(rule.bonus[0], []).append(use(name, 0, rule.bonus[1], True))
        for order, (matrix, seeds) in enumerate(rule.votes):
            uses.setdefault(matrix, []).append(use(name, order, seeds, False))
    seeds = items.select("session", F.col("aid").alias("seed"), F.explode(F.array(*[
        F.struct(F.lit(matrix).alias("matrix"), F.array_compact(F.array(*found)).alias("uses"))
        for matrix, found in uses.items()])).alias("s")).select("session", "seed", "s.*").filter(F.size("uses") > 0)
    hits = seeds.join(neighbors.select("matrix", F.col("aid").alias("seed"), "aid_right", F.col("rank").alias("nb_rank")),
                      ["matrix", "seed"])
    # Matrix, seed and neighbour rank in one number, which an aggregate can keep without sorting its rows.
    key = F.shiftleft(F.col("u.m").cast("long"), 58) + F.shiftleft(F.col("u.seed_idx").cast("long"), 26) + F.col("nb_rank")
    hits = hits.select("session", F.col("aid_right").alias("aid"), "nb_rank", F.explode("uses").alias("u")).select(
        "u.list", "session", "aid", F.lit(1).alias("votes"), key.alias("key"))

    own = items.select("session", "aid", "first_pos", "all_idx", F.explode(F.array(*[
        F.struct(F.lit(name).alias("list"), F.col(f"score_{exponents.index(rule.a)}").alias("score"))
        for name, rule in rules.items()])).alias("s")).select("s.list", "session", "aid", "s.score", "first_pos", "all_idx")
    lists = F.explode(F.array(*[F.struct(F.lit(name).alias("list"), F.lit(rule.popular).alias("type")) for name, rule in rules.items()]))
    # The table of popular items holds at most 20 rows per type, so it is broadcast.
    padding = items.filter("all_idx = 0 and not long").select("session", lists.alias("l")).select("session", "l.*").join(
        F.broadcast(popular.select("type", "aid", F.col("rank").alias("pop_rank"))), "type")
    every = own.unionByName(hits, allowMissingColumns=True).unionByName(
        padding.select("list", "session", "aid", "pop_rank"), allowMissingColumns=True)
    merged = in_parts(every, "session", -(-items.count() // TASK_ITEMS)).groupBy("list", "session", "aid").agg(
        *[F.max(c).alias(c) for c in ("score", "first_pos", "all_idx", "pop_rank")],
        F.sum("votes").alias("votes"), F.min("key").alias("key"))

    per_list = Window.partitionBy("session", "list")
    voted = F.row_number().over(per_list.orderBy(F.col("votes").desc_nulls_last(), "key"))
    merged = merged.withColumn("_voted", F.when(F.col("votes").isNotNull(), voted)).withColumn(
        "long", F.max("all_idx").over(per_list) + 1 >= k)
    total = round9(F.coalesce("score", F.lit(0.0)) + F.lit(NEIGHBOR_BONUS) * F.coalesce("votes", F.lit(0)))
    tier = F.when(F.col("all_idx").isNotNull(), 0).when(F.col("_voted") <= k, 1).when(F.col("pop_rank").isNotNull(), 2)
    place = F.when(tier == 0, F.col("all_idx")).when(tier == 1, F.col("_voted")).otherwise(F.col("pop_rank"))
    ranked = merged.withColumn("total", F.when(F.col("long"), total)).withColumn(
        "tier", F.when(~F.col("long"), tier)).withColumn("place", F.when(~F.col("long"), place)).filter("long or tier is not null")
    return top_k_per_group(ranked, ["session", "list"], [
        F.col("total").desc(), F.col("tier"), F.col("place"), F.col("first_pos").isNull(), F.col("first_pos"),
        F.col("key")], k).select("list", "session", "aid", F.col("rank").cast("int"))


def popular_by_type(events: DataFrame, k: int = 20) -> DataFrame:
    """``(type, rank, aid)``: the ``k`` most frequent items of each type code, ties smaller aid."""
    counts = events.groupBy("type", "aid").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, "type", [F.col("n").desc(), F.col("aid")], k).select(
        "type", F.col("rank").cast("int"), "aid"
    )


def recommend_last_actions(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest distinct ``(aid, type)`` pairs, each dated by its first occurrence."""
    pairs = events.groupBy("session", "aid", "type").agg(F.min("ts").alias("first_ts"))
    top = top_k_per_group(
        pairs, "session", [F.col("first_ts").desc(), F.col("type").desc(), F.col("aid").desc()], k
    )
    return top.select("session", F.col("rank").cast("int"), "aid", F.col("type").cast("int"))


def recommend_history(events: DataFrame) -> DataFrame:
    """Every distinct item of the session, most recently touched first."""
    last = events.groupBy("session", "aid").agg(F.max(F.struct("ts", "type", "aid")).alias("last"))
    w = Window.partitionBy("session").orderBy(F.col("last").desc())
    return last.select("session", "aid", F.row_number().over(w).cast("int").alias("rank"))


def recommend_next_item(events: DataFrame, transitions: DataFrame, popular: DataFrame,
                        k: int = 20) -> DataFrame:
    """Baseline list of ``k`` items.

    Sessions with at least ``k`` events: their last ``k`` events in
    ``(type, ts, aid)`` order, listed in that order (items may repeat).
    Otherwise history latest first, then the ``2k`` items with the largest summed
    transition counts from the history that are not in it, then popular items
    not yet listed. ``popular`` is ``(rank, aid)``.
    """
    n = events.groupBy("session").agg(F.count(F.lit(1)).alias("n"))
    ev = events.join(n, "session")
    w_desc = Window.partitionBy("session").orderBy(F.col("type").desc(), F.col("ts").desc(), F.col("aid").desc())
    long_ev = ev.filter(F.col("n") >= k).withColumn("_r", F.row_number().over(w_desc)).filter(F.col("_r") <= k)
    long_ranked = long_ev.select("session", (F.lit(k) + 1 - F.col("_r")).cast("int").alias("rank"), "aid")

    short_ev = ev.filter(F.col("n") < k).drop("n")
    hist = recommend_history(short_ev)
    nxt = transitions.select(F.col("aid").alias("_src"), F.col("aid_next").alias("aid"), F.col("n").alias("c"))
    sums = (
        hist.select("session", F.col("aid").alias("_src"))
        .join(nxt, "_src")
        .groupBy("session", "aid")
        .agg(F.sum("c").alias("c"))
        .join(hist.select("session", "aid"), ["session", "aid"], "left_anti")
    )
    nexts = top_k_per_group(sums, "session", [F.col("c").desc(), F.col("aid")], 2 * k, "idx")
    tier0 = hist.select("session", "aid", F.lit(0).alias("tier"), F.col("rank").cast("long").alias("idx"))
    tier1 = nexts.select("session", "aid", F.lit(1).alias("tier"), F.col("idx").cast("long"))
    sessions = hist.select("session").distinct().withColumn("_one", F.lit(1))
    # At most k popular items: a bounded table, broadcast.
    pop = F.broadcast(popular.select(F.lit(1).alias("_one"), "aid", F.col("rank").cast("long").alias("idx")))
    tier2 = (
        sessions.join(pop, "_one")
        .select("session", "aid", F.lit(2).alias("tier"), "idx")
        .join(tier0.select("session", "aid").unionByName(tier1.select("session", "aid")),
              ["session", "aid"], "left_anti")
    )
    short_ranked = top_k_per_group(
        tier0.unionByName(tier1).unionByName(tier2), "session", [F.col("tier"), F.col("idx")], k
    ).select("session", F.col("rank").cast("int"), "aid")
    return long_ranked.unionByName(short_ranked)
