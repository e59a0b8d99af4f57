"""Item kNN by cosine similarity of item columns of a session-item weight table.

``sim(i, j) = Σ_s x(s, i)·x(s, j) / (|x_i|·|x_j|)``. Item columns are first
scaled to unit norm (norms from a ``groupBy('aid')``, joined back), then the
session self-join emits ``y(s, i)·y(s, j)`` once per unordered pair and a partial-then-final sum per
item pair gives the cosine. Only pairs sharing a session get an edge. A long session is cut into blocks of
items, whose pairs of blocks are joined in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import round9, top_k_per_group
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import TASK_ITEMS, in_parts

#: Items of a session that one task pairs with each other, or with as many others.
SESSION_BLOCK = 512


def tfidf_weights(weights: DataFrame) -> DataFrame:
    """``x(s, i) = sqrt(w(s, i))·ln(N / (1 + d(s)))``: N distinct items overall, d(s) in the session.

    Long sessions are damped. ``N`` is one scalar.
    """
    n_items = weights.select("aid").distinct().count()
    d = weights.groupBy("session").agg(F.count(F.lit(1)).alias("_d"))
    return weights.join(d, "session").select(
        "session",
        "aid",
        (F.sqrt("weight") * F.log(F.lit(float(n_items)) / (F.lit(1.0) + F.col("_d")))).alias("weight"),
    )


def unit_columns(x: DataFrame) -> DataFrame:
    """Scale each item's column to unit Euclidean norm; items of zero norm drop."""
    norms = x.groupBy("aid").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return x.join(norms.filter(F.col("_norm") > 0), "aid").select(
        "session", "aid", (F.col("weight") / F.col("_norm")).alias("y")
    )


def summed_products(y: DataFrame, columns: list[str], block: int = SESSION_BLOCK) -> DataFrame:
    """Per unordered item pair (``aid <= aid_right``) the sum over shared sessions of the products of ``columns``.

    A session with more than ``block`` items has them dealt to parts by hash. An item of part ``a`` meets those of part ``b``
    in the cell ``(a, b)``, ``a <= b``, so the pairs of one session spread over as many keys as it has cells.
    """
    y = materialize(y, y.sparkSession, "unit_columns")
    long = y.groupBy("session").count().filter(F.col("count") > block).select(
        "session", F.ceil(F.col("count") / block).cast("int").alias("_parts"))
    cut = y.join(long, "session", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))).withColumn(
        "_part", F.pmod(F.xxhash64("aid"), F.col("_parts")).cast("int"))
    left = cut.select("session", "aid", *columns, F.col("_part").alias("_a"),
                      F.explode(F.sequence("_part", F.col("_parts") - 1)).alias("_b"))
    right = cut.select("session", F.col("aid").alias("_other"), *[F.col(c).alias(f"_r_{c}") for c in columns],
                       F.explode(F.sequence(F.lit(0), "_part")).alias("_a"), F.col("_part").alias("_b"))
    return (left.join(right, ["session", "_a", "_b"]).filter("_a < _b or aid <= _other")
            .groupBy(F.least("aid", "_other").alias("aid"), F.greatest("aid", "_other").alias("aid_right"))
            .agg(*[F.sum(F.col(c) * F.col(f"_r_{c}")).alias(c) for c in columns]))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Edges in both directions from sums of unordered pairs (``aid <= aid_right``); the diagonal stays single."""
    ends = F.array(F.struct("aid", "aid_right"), F.struct(F.col("aid_right").alias("aid"), F.col("aid").alias("aid_right")))
    sums = [c for c in pairs.columns if c not in ("aid", "aid_right")]
    return pairs.select(F.explode(F.array_distinct(ends)).alias("_e"), *sums).select("_e.aid", "_e.aid_right", *sums)


def cosine_similarity(x: DataFrame) -> DataFrame:
    """All item pairs that share a session, with their cosine (the diagonal included)."""
    return both_directions(summed_products(unit_columns(x), ["y"]).withColumnRenamed("y", "sim"))


def item_knn(weights: DataFrame, k: int = 100, tfidf: bool = False, items: DataFrame | None = None) -> DataFrame:
    """The ``k`` most similar items per item, sim rounded to 9 places, ties by smaller aid_right.

    Returns ``aid, aid_right, sim, rank``; each item is its own first neighbour. Only the items of ``items`` get
    neighbours, if given.
    """
    x = tfidf_weights(weights) if tfidf else weights.select("session", "aid", "weight")
    sims = cosine_similarity(x).withColumn("sim", round9("sim"))
    if items is not None:
        sims = sims.join(items.select("aid").distinct(), "aid", "left_semi")
    top = top_k_per_group(sims, "aid", [F.col("sim").desc(), F.col("aid_right")], k)
    return top.select("aid", "aid_right", "sim", F.col("rank").cast("int"))


def item_knn_cosine(weights: DataFrame, k: int = 100, items: DataFrame | None = None) -> DataFrame:
    return item_knn(weights, k, tfidf=False, items=items)


def item_knn_tfidf(weights: DataFrame, k: int = 200) -> DataFrame:
    return item_knn(weights, k, tfidf=True)


def knn_scores(session_weights: DataFrame, neighbors: DataFrame, k: int = 100,
               drop_seen: bool = False) -> DataFrame:
    """Score items for sessions: ``score(s, j) = Σ_i w(s, i)·sim(i, j)`` over the stored edges.

    Keeps the ``k`` best per session by score rounded to 9 places, ties by
    smaller aid; with ``drop_seen`` the session's own items are removed first.
    Each session row fans out to at most K neighbour rows.
    """
    nb = neighbors.select(F.col("aid").alias("_src"), F.col("aid_right").alias("aid"), "sim")
    w = session_weights.select("session", F.col("aid").alias("_src"), "weight")
    scored = w.join(nb, "_src").groupBy("session", "aid").agg(
        F.sum(F.col("weight") * F.col("sim")).alias("score")
    ).withColumn("score", round9("score"))
    if drop_seen:
        scored = scored.join(session_weights.select("session", "aid"), ["session", "aid"], "left_anti")
    top = top_k_per_group(scored, "session", [F.col("score").desc(), F.col("aid")], k)
    return top.select("session", "aid", "score", F.col("rank").cast("int"))


def with_idf(x: DataFrame) -> DataFrame:
    """Adds ``_idf = ln(N / (1 + d(s)))`` to ``(session, aid, ...)``: N distinct items overall, d in the session.

    ``N`` is one scalar; ``d`` is joined back on ``session``, which the input is
    already partitioned by, so the join adds no shuffle.
    """
    n_items = x.select("aid").distinct().count()
    d = x.groupBy("session").agg(F.count(F.lit(1)).alias("_d"))
    return x.join(d, "session").withColumn("_idf", F.log(F.lit(float(n_items)) / (F.lit(1.0) + F.col("_d"))))


def _best(df: DataFrame, key: str, tie: str, ks: dict[str, int]) -> DataFrame:
    """``df`` with each column of ``ks`` kept only where it is among the largest of its group, as many as ``ks`` says.

    Elsewhere it turns null; rows that are left without a value go. Groups are those of ``key``, ties go to the smaller ``tie``.
    """
    def kept(c: str, k: int):
        place = F.row_number().over(Window.partitionBy(key).orderBy(F.col(c).desc_nulls_last(), F.col(tie)))
        return F.when(place <= k, F.col(c)).alias(c)

    return df.select(*[c for c in df.columns if c not in ks], *[kept(c, k) for c, k in ks.items()]).filter(
        F.coalesce(*ks).isNotNull())


def item_knn_multi(x: DataFrame, ks: dict[str, int], items: DataFrame | None = None) -> DataFrame:
    """Cosine kNN for several item-column weightings in one pass: ``(aid, aid_right, <run>...)``.

    ``x`` is ``(session, aid, <run>...)`` with one weight column per run and
    ``ks`` the neighbours kept per run. The session self-join and the pair
    aggregate, the expensive steps, run once for all runs; each run keeps its
    own top ``k`` (sim rounded to 9 places, ties by smaller aid_right) and is null
    for other neighbours. Items whose column has zero norm in a run have no edges in that run.
    Only the items of ``items`` get neighbours, if given: scores for some sessions need those of their own items.
    """
    runs = list(ks)
    norms = x.groupBy("aid").agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(f"_n_{c}") for c in runs])
    y = x.join(norms, "aid").select(
        "session", "aid",
        *[F.when(F.col(f"_n_{c}") > 0, F.col(c) / F.col(f"_n_{c}")).alias(c) for c in runs],
    )
    sims = both_directions(summed_products(y, runs))
    if items is not None:
        sims = sims.join(items.select("aid").distinct(), "aid", "left_semi")
    sims = sims.select("aid", "aid_right", *[round9(c).alias(c) for c in runs])
    return materialize(_best(sims, "aid", "aid_right", ks), x.sparkSession, "neighbors")


def knn_scores_multi(session_x: DataFrame, neighbors: DataFrame, weight_of_run: dict[str, str],
                     k: int = 100) -> DataFrame:
    """:func:`knn_scores` for several runs in one join: ``(session, aid, <run>...)``, null where a run does not list the item.

    ``session_x`` is ``(session, aid, <weight column>...)``; ``weight_of_run``
    names the weight column that each run of ``neighbors`` is multiplied with.
    """
    w = materialize(session_x, session_x.sparkSession, "session_weights")
    nb = neighbors.select(F.col("aid").alias("_src"), F.col("aid_right").alias("aid"), *weight_of_run)
    # A run may be called like its weight column.
    weighed = w.select("session", F.col("aid").alias("_src"), *[F.col(c).alias(f"_w_{r}") for r, c in weight_of_run.items()])
    products = weighed.join(nb, "_src").select("session", "aid", *[(F.col(f"_w_{r}") * F.col(r)).alias(r) for r in weight_of_run])
    scored = in_parts(products, "session", -(-w.count() // TASK_ITEMS)).groupBy("session", "aid").agg(
        *[round9(F.sum(r)).alias(r) for r in weight_of_run])
    return _best(scored, "session", "aid", dict.fromkeys(weight_of_run, k))
