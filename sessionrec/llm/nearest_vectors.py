"""Nearest vectors by shifted space-filling curves, completed by a pruned exact scan.

Vectors are projected on a few random directions and sorted along a Hilbert curve, once for each of several
projections. Neighbours on a curve are compared, and the best of all curves give each query a score that its nearest
vectors must reach. Where directions are many and spread evenly, curve neighbours alone miss most of the nearest; so a scan
in blocks then finds every vector that reaches the query's score, which leaves few rows to move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

CURVES, AXES, BITS = 4, 7, 9
#: Neighbours on each side of a query along a curve.
REACH = 64
QUERY_BLOCK, ROW_BLOCK = 8192, 4096
#: Queries whose scores against a block of rows are held at once.
AT_ONCE = 512


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit integer coordinates, one row each."""
    x = cells.T.astype(np.int64)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed in one order, so that equal vectors have equal scores."""
    return (one * other).sum(axis=-1)


def _place_on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = _matrix(batch["vector"])
            x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
            for curve in range(CURVES):
                random = np.random.default_rng(curve)
                spread = 1 / (1 + np.exp(-1.7 * x @ random.normal(size=(x.shape[1], AXES))))
                cells = ((spread + random.random(AXES)) / 2 * (1 << BITS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_keys(cells, BITS)), *batch.columns],
                    ["curve", "key", "id", "is_query", "vector"])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _compare_neighbours(k: int):
    """Rows come sorted along a curve; a query meets the ``REACH`` rows before and after it in its batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, ids = _matrix(batch["vector"]), batch["id"].to_numpy()
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for q in np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False)):
                near = np.arange(max(0, q - REACH), min(len(x), q + REACH + 1))
                near = near[ids[near] != ids[q]]
                scores = _products(x[q], x[near])
                best = _best(ids[near], scores, k)
                found.append((np.full(len(best), ids[q]), ids[near][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    floor = rows["floor"].to_numpy(np.float64).tobytes() if "floor" in rows else b""
    return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                         "vectors": [np.stack(rows["vector"]).astype(np.float64).tobytes()], "floors": [floor]})


def _scan(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                x = np.frombuffer(row["q_vectors"]).reshape(len(queries), -1)
                y = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                floor = np.frombuffer(row["q_floors"])
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for q in range(len(queries)):
                    if q % AT_ONCE == 0:
                        products = x[q:q + AT_ONCE] @ y.T
                        slack = 1e-9 * np.maximum(1, np.abs(products).max(axis=1))
                    row, spare = products[q % AT_ONCE], slack[q % AT_ONCE]
                    near = np.flatnonzero((row >= floor[q] - spare) & (ids != queries[q]))
                    if len(near) > 4 * k:
                        least = np.partition(row[near], -k)[-k]
                        near = near[row[near] >= least - spare]
                    scores = _products(x[q], y[near])
                    best = _best(ids[near], scores, k)
                    found.append((np.full(len(best), queries[q]), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def curve_neighbours(rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best ``k`` of the rows near each query on any curve."""
    kind = dict(rows.dtypes)["vector"]
    return (rows.mapInArrow(_place_on_curves, f"curve int, key long, id long, is_query boolean, vector {kind}")
            .repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
            .mapInArrow(_compare_neighbours(k), "query_id long, vec_id long, score double"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them. A query is not its own
    candidate; ties go to the smaller vec_id; with fewer candidates all are returned. Rows without vec_id take no part,
    nor do vectors that are null, zero, hold null or non-finite values, or differ in length from most others.
    Of rows that repeat a vec_id one counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
                         & F.exists("embedding", lambda v: v != 0))
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = materialize(rows.where(F.size("embedding") == (usual["length"] if usual else 0)).select(
        F.col("vec_id").cast("long").alias("id"), is_query.alias("is_query"),
        F.col("embedding").cast(kind).alias("vector")).dropDuplicates(["id"]), spark, "vectors")

    near = _top(curve_neighbours(rows, k), k)
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    queries = materialize(rows.where("is_query").join(floors, "id", "left").select(
        "id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")), spark, "queries")

    def blocks(data: DataFrame, size: int) -> tuple[DataFrame, int]:
        count = -(-data.count() // size) or 1
        return data.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block").applyInPandas(
            _pack, "block long, ids binary, vectors binary, floors binary"), count

    all_blocks, n_blocks = blocks(rows.select("id", "vector"), ROW_BLOCK)
    query_blocks, n_queries = blocks(queries, QUERY_BLOCK)
    # Both sides carry the number of the block pair, so tasks grow with the number of pairs.
    left = all_blocks.selectExpr("ids", "vectors", "block", f"explode(sequence(0L, {n_queries - 1}L)) as other")
    right = query_blocks.selectExpr("ids as q_ids", "vectors as q_vectors", "floors as q_floors", "block as other",
                                    f"explode(sequence(0L, {n_blocks - 1}L)) as block")
    pairs = left.join(right.hint("shuffle_hash"), ["block", "other"])
    return _top(pairs.drop("block", "other").mapInArrow(_scan(k), "query_id long, vec_id long, score double"), k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
