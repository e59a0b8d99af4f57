"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

A document's sketch has one register per hash function: the exponent of the smallest hash among its shingles, on a
scale whose steps grow exponentially. Sketches merge by taking the larger register, and two sketches agree in about
as many registers as their sets overlap. Bands of registers propose groups; in a group the likelihood of the
registers rules out dissimilar pairs, and the others are compared on all their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.components import connected_components
from sessionrec.llm.words import mix, shingle_sets
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

#: Two sets that are 85 (80) per cent alike share no band once in 4 billion (4 million) times.
BANDS, BAND_WIDTH = 38, 5
REGISTERS = BANDS * BAND_WIDTH
BASE = 1.02
#: Members of a group that one task compares with each other, or with as many others.
BLOCK = 1024
#: How far below the threshold a likelihood estimate may lie before a pair is ruled out: five standard errors and more.
MARGIN = 0.16
#: Parts that a group's documents are dealt to while they learn its size.
DEALT = 64

_seeds = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTOR, _SHIFT = (_seeds[:REGISTERS] | np.uint32(1))[:, None], _seeds[REGISTERS:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of shingle codes; an empty set has only zeros."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(codes), 2048):
        np.minimum(least, (_FACTOR * codes[at:at + 2048] + _SHIFT).min(axis=1), out=least)
    return np.floor(-np.log((least + 1.0) / 2**32) / np.log(BASE)).astype(np.uint16)


def band_codes(sketch: np.ndarray) -> np.ndarray:
    """One code per band of registers, different for the same values in another band."""
    codes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for values in sketch.reshape(BANDS, BAND_WIDTH).T.astype(np.uint64):
        codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + values)
    return codes.view(np.int64)


def likely(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity to each other sketch is ``least`` or more.

    With both set sizes known, a register is larger on one side, on the other, or equal with probabilities that
    depend on the similarity alone. The log-likelihood is concave in it, so its slope at ``least`` tells on
    which side the maximum lies.
    """
    share = size / (size + sizes)
    rest = 1 - share
    here, there = share - rest * least, rest - share * least
    fits = (here > 0) & (there > 0)
    equal, more = (others == sketch).sum(axis=1), (others < sketch).sum(axis=1)
    fewer = REGISTERS - equal - more
    slope = equal / least - more * rest / np.where(fits, here, 1) - fewer * share / np.where(fits, there, 1)
    return fits & (slope >= 0)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_codes(registers(shingles)))
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, flat)],
                ["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _members(width: int):
    """A row with the full set for each group and block pair that a document takes part in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            groups = batch["groups"].to_pylist()
            for doc, own, shingles in zip(batch["doc_id"].to_pylist(), groups, shingle_sets(batch["text"], width)):
                data, sketch = shingles.tobytes(), registers(shingles).tobytes()
                for group in own:
                    parts = group["parts"]
                    part = int(mix(np.array([doc], np.int64).view(np.uint64))[0] % np.uint64(parts))
                    rows += [(group["pivot"], min(part, k) * parts + max(part, k), part, doc, sketch, data)
                             for k in range(parts)]
            for at in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows[at:at + 1000]),
                         (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["pivot", "cell", "part", "doc_id", "sketch", "shingles"])
    return run


def _links(docs: list, parts: list, sketches: list, sets: list, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a block pair which similar pairs connect: no more than documents."""
    root = list(range(len(docs)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    found = []
    sets = [np.frombuffer(x, np.uint64) for x in sets]
    sizes, side = np.array([len(x) for x in sets]), np.array(parts)
    table = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS)
    across = len(set(parts)) > 1
    for i in range(len(docs) - 1):
        close = likely(table[i], sizes[i], table[i + 1:], sizes[i + 1:], percent / 100 - MARGIN)
        if across:
            close &= side[i + 1:] != side[i]
        for j in (np.flatnonzero(close) + i + 1).tolist():
            if docs[i] == docs[j] or find(i) == find(j):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                root[find(i)] = find(j)
                found.append((docs[i], docs[j]))
    return found


def _confirm(percent: int):
    """Rows come sorted by group and block pair; one block pair at a time is held in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, ([], [], [], [])

        def links() -> pa.RecordBatch:
            pairs = np.array(_links(*held, percent), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("pivot", "cell", "doc_id", "part", "sketch", "shingles")]
            for pivot, cell, *row in zip(*columns):
                if (pivot, cell) != key:
                    if len(held[0]) > 1:
                        yield links()
                    key, held = (pivot, cell), ([], [], [], [])
                for values, value in zip(held, row):
                    values.append(value)
        if len(held[0]) > 1:
            yield links()
    return run


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when the intersection of their sets of distinct ``width``-word shingles is at least
    ``percent`` per cent of the union. ``component_id`` is the smallest doc_id that links reach, ``kept`` marks it.

    Documents with equal sets are one class and only its first is compared. Documents that share a band meet in the
    group of the band's smallest doc_id. Large groups are cut into blocks whose pairs are spread over tasks, and a
    task returns at most one link per document, so no list of all pairs is ever made.

    Null and empty texts have no shingles and link to nothing. Rows without doc_id are left out; a repeated doc_id
    gets a row each time. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = materialize(docs.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, set_id binary, bands array<long>"), spark, "sketches")
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), spark, "classes")
    first = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = first.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    pairs = materialize(banded.join(shared, "band").select("pivot", "doc_id").distinct(), spark, "groups")
    large = pairs.groupBy("pivot").count().where(F.col("count") > BLOCK).select(
        "pivot", F.ceil(F.col("count") / BLOCK).alias("parts"), F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("deal"))
    groups = pairs.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(DEALT)).cast("int")).join(
        large, ["pivot", "deal"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))).groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "parts")).alias("groups"))
    links = (
        docs.join(groups.hint("shuffle_hash"), "doc_id")
        .mapInArrow(_members(width), "pivot long, cell long, part long, doc_id long, sketch binary, shingles binary")
        .repartition("pivot", "cell").sortWithinPartitions("pivot", "cell")
        .mapInArrow(_confirm(percent), "a long, b long"))
    found = connected_components(links, "a", "b")
    classes = classes.join(found, classes["first_id"] == found["node"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(materialize(classes, spark, "class_components"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 per cent in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
