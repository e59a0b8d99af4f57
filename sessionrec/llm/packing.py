"""Packing documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.pieces import encoder
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

#: Pieces that one task packs together: enough that a partly filled last sequence does not matter.
GROUP = 50_000


def _cut(tokenizer: str, capacity: int, end: int):
    """Token ids of each document, cut into pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer, "ids").ids(batch["text"])):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices: longest pieces first, each into the fullest bin that holds it."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room for exactly r
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[bin_].append(i)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([i])
        if room > size:
            with_room.setdefault(room - size, []).append(bin_)
            rooms |= 1 << (room - size)
    return bins


def least_bins(lengths: list[int], capacity: int) -> int:
    """A number of bins that no packing can stay below.

    Pieces longer than half a bin each need their own, those longer than a third one bin for two, and so on; the shorter
    ones need what the room beside longer ones does not hold.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    longer = np.cumsum(count[::-1])[::-1]  # pieces of each length or more
    total = np.cumsum((count * np.arange(capacity + 1))[::-1])[::-1]
    half = capacity // 2 + 1
    shared = max(-(-int(longer[capacity // (k + 1) + 1]) // k) for k in range(1, capacity))
    # Beside a piece longer than capacity - least, none of length least or more has room.
    least = np.arange(1, half)
    alone = longer[capacity - least + 1]
    beside = (longer[half] - alone) * capacity - (total[half] - total[capacity - least + 1])
    rest = total[least] - total[half] - beside
    return max(shared, int((longer[half] + np.maximum(0, -(-rest // capacity))).max(initial=0)))


class Partners:
    """Underfull bins by what they can give for a longer piece: nothing, one piece or two.

    For each total length given, one integer has a bit set for every room that some bin with such pieces has.
    """

    def __init__(self, capacity: int):
        self.rooms = [0] * capacity
        self.widest = np.full(capacity, -1)
        self.bins: dict[tuple[int, int], set[int]] = {}

    @staticmethod
    def gifts(held: list[int]) -> dict[int, tuple[int, ...]]:
        """The pieces (lengths) for each total that one or two of them have."""
        one = sorted(set(held))
        two = {a + b: (a, b) for k, a in enumerate(one) for b in one[k + (held.count(a) < 2):]}
        return two | {a: (a,) for a in one} | {0: ()}

    def change(self, number: int, held: list[int], room: int, present: bool) -> None:
        """Add bin ``number`` or take it out."""
        for given in self.gifts(held):
            if given < len(self.rooms):
                here = self.bins.setdefault((given, room), set())
                (here.add if present else here.discard)(number)
                if present or not here:
                    self.rooms[given] = self.rooms[given] & ~(1 << room) | present << room
                    self.widest[given] = self.rooms[given].bit_length() - 1

    def find(self, size: int) -> tuple[int, int] | None:
        """A bin that takes a piece of ``size`` for the shortest pieces, and their total; of several the fullest."""
        fitting = np.flatnonzero(self.widest[:size] >= np.arange(size, 0, -1))
        if not len(fitting):
            return None
        given = int(fitting[0])
        rooms = self.rooms[given] >> (size - given)
        room = size - given + (rooms & -rooms).bit_length() - 1
        return next(iter(self.bins[given, room])), given


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search that empties bins: the emptiest ones give their pieces to fuller underfull bins.

    A piece moves where it fits; else it is exchanged for one or two pieces that are shorter together. Each step adds
    to the sum of squared fills. The search ends when no step is left, or no fewer bins are possible.
    Bins with the same lengths have the same steps open to them, so when one has none left the others are passed over.
    """
    least, left = least_bins(lengths, capacity), len(bins)
    moved = True
    while left > least and moved:
        moved = False
        held = [[lengths[i] for i in b] for b in bins]
        room = [capacity - sum(h) for h in held]
        partners = Partners(capacity)
        under = sorted((k for k in range(len(bins)) if room[k]), key=lambda k: -room[k])
        for k in under:
            partners.change(k, held[k], room[k], True)
        stuck: set[tuple[int, ...]] = set()
        for low in under:
            partners.change(low, held[low], room[low], False)
            while held[low] and room[low] and tuple(sorted(held[low])) not in stuck:
                steps = ((size, partners.find(size)) for size in sorted(set(held[low]), reverse=True))
                size, found = next((s for s in steps if s[1]), (0, None))
                if not found:
                    stuck.add(tuple(sorted(held[low])))
                    break
                stuck.clear()
                moved = True
                other, given = found
                partners.change(other, held[other], room[other], False)
                for source, target, sizes in ((low, other, (size,)), (other, low, partners.gifts(held[other])[given])):
                    for s in sizes:
                        at = held[source].index(s)
                        held[target].append(held[source].pop(at))
                        bins[target].append(bins[source].pop(at))
                room[low] += size - given
                room[other] -= size - given
                if room[other]:
                    partners.change(other, held[other], room[other], True)
            if not held[low]:
                left -= 1
                if left == least:
                    break
        bins = [b for b in bins if b]
    return bins


def _pack(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, held in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in held:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return rows.drop(columns="part").assign(sequence_id=(rows["part"].to_numpy() << 32) + sequence, offset=offset)
    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    A document is its token ids and the id ``end``. Longer ones than ``capacity`` are cut into full pieces, of which
    the first may be shorter. Pieces are dealt at random into groups of about 50,000, and each group is packed by best
    fit and a local search. Null and empty texts are the id ``end`` alone. Rows without doc_id are packed as well, and a
    repeated row is packed each time. Other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = materialize(documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _cut(tokenizer, capacity, end), "doc_id long, piece int, start long, length long, ids_crc32 long"), spark, "pieces")
    parts = -(-pieces.count() // GROUP) or 1
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
        .groupBy("part").applyInPandas(
            _pack(capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
