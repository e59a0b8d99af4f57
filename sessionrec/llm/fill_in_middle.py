"""Texts turned into fill-in-the-middle examples: the end is moved before a middle part that a model learns to fill in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.words import slices, utf8, word_spans
from sessionrec.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block of text that the tree counts as one.
BLOCK = 256


class BlockTree:
    """A Fenwick tree over blocks of bytes: how many units and how many code points begin in each.

    Node ``i`` holds the sums over the blocks from ``i`` without its lowest bit up to ``i``.
    """

    def __init__(self, units: np.ndarray, points: np.ndarray):
        """``units`` and ``points`` mark the bytes where one begins."""
        self.size = len(units)
        blocks = self.size // BLOCK + 1
        self.marks = np.zeros((2, blocks * BLOCK), bool)
        self.marks[:, :self.size] = units, points
        upto = np.zeros((2, blocks + 1), np.int64)
        np.cumsum(self.marks.reshape(2, blocks, BLOCK).sum(axis=2), axis=1, out=upto[:, 1:])
        node = np.arange(blocks + 1)
        self.sums = upto - upto[:, node & (node - 1)]

    def find(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte where each of the given units begins, and the code points before it; past the last, the end."""
        block, left, points = np.zeros(len(unit), np.int64), unit.copy(), np.zeros(len(unit), np.int64)
        for bit in reversed(range(self.sums.shape[1].bit_length())):
            further = np.minimum(block + (1 << bit), self.sums.shape[1] - 1)
            go = (block + (1 << bit) < self.sums.shape[1]) & (self.sums[0, further] <= left)
            left -= np.where(go, self.sums[0, further], 0)
            points += np.where(go, self.sums[1, further], 0)
            block = np.where(go, further, block)
        byte = np.full(len(unit), self.size)
        inside = np.flatnonzero(block < self.sums.shape[1] - 1)
        units, chars = self.marks.reshape(2, -1, BLOCK)[:, block[inside]]
        place = (np.cumsum(units, axis=1) > left[inside, None]).argmax(axis=1)
        byte[inside] = block[inside] * BLOCK + place
        points[inside] += (chars & (np.arange(BLOCK) < place[:, None])).sum(axis=1)
        return byte, points


def _unit_starts(data: np.ndarray, at: np.ndarray, points: np.ndarray, unit: str) -> np.ndarray:
    if unit == "character":
        return points
    starts = np.zeros(len(data), bool)
    starts[word_spans(data, at)[0]] = True
    starts[at[:-1][np.diff(at) > 0]] = True
    return starts


def fill_in_middle(documents: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
                   unit: str = "character") -> DataFrame:
    """``doc_id, form, n_units, prefix_chars, middle_chars, output`` for every document.

    Each text is cut at two random places into prefix, middle and suffix. ``form`` tells how ``output`` joins them:
    ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. About ``plain``
    per cent of the texts stay as they are (``plain``, with null lengths), and so do empty ones and those that hold
    one of the three marks; of the others, ``suffix_first`` per cent become ``spm``. Parts can be empty.

    Cuts fall between units: characters (code points), or words (``word``: a word with the white space after it; white
    space at the beginning is a unit of its own). The numbers come from a hash of ``seed`` and doc_id, so a repeated row
    is cut in the same places; rows without doc_id share one hash. Null texts count as empty. Other columns are ignored.
    """
    if unit not in ("character", "word"):
        raise ValueError("unit is 'character' or 'word'")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch["text"])
            names = ["" if d is None else str(d) for d in batch["doc_id"].to_pylist()]
            chance = np.frombuffer(b"".join(hashlib.sha256(f"{seed}:{d}".encode()).digest() for d in names), ">u4")
            chance = chance.reshape(-1, 8)[:, :4].astype(np.int64)
            for a, b in slices(at):
                data, own = raw[at[a]:at[b]], at[a:b + 1] - at[a]
                points = (data & 0xC0) != 0x80
                units = _unit_starts(data, own, points, unit)
                first = np.concatenate([[0], np.cumsum(units)])[own]
                size, drawn = np.diff(first), chance[a:b]
                cuts = np.sort(drawn[:, :2] % (size + 1)[:, None], axis=1)
                tree = BlockTree(units, points)
                byte, before = tree.find((first[:-1, None] + cuts).ravel())
                byte, before = byte.reshape(-1, 2), before.reshape(-1, 2)
                start = np.concatenate([[0], np.cumsum(points)])[own[:-1]]
                whole = data.tobytes()
                forms, lengths, outputs = [], [], []
                for i, (x, y) in enumerate(zip(own[:-1].tolist(), own[1:].tolist())):
                    text, (p, m) = whole[x:y], (byte[i] - x).tolist()
                    if not text or drawn[i, 2] % 100 >= 100 - plain or any(
                            mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain"), lengths.append((None, None)), outputs.append(text)
                        continue
                    parts = [PREFIX.encode() + text[:p], SUFFIX.encode() + text[m:]]
                    swap = drawn[i, 3] % 100 < suffix_first
                    forms.append("spm" if swap else "psm")
                    lengths.append((int(before[i, 0] - start[i]), int(before[i, 1] - before[i, 0])))
                    outputs.append(b"".join(parts[::-1] if swap else parts) + MIDDLE.encode() + text[p:m])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(forms), pa.array(size),
                     *[pa.array(column, pa.int64()) for column in zip(*lengths)], pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "form", "n_units", "prefix_chars", "middle_chars", "output"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        cut, "doc_id long, form string, n_units long, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    prefix, suffix, middle = (F.locate(mark, output) for mark in (PREFIX, SUFFIX, MIDDLE))

    def part(start: Column, end: Column) -> Column:
        return F.substring(output, start + len(PREFIX), end - start - len(PREFIX))

    last = F.substring(output, middle + len(MIDDLE), F.length(output))
    return (F.when(form == "psm", F.concat(part(prefix, suffix), last, part(suffix, middle)))
            .when(form == "spm", F.concat(part(prefix, middle), last, part(suffix, prefix)))
            .otherwise(output))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's example, and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return examples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
