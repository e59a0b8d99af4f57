"""Stretches of a text that repeat the same words again and again, and the text without the repetitions.

Words that equal the one ``lag`` words before them lie on a diagonal of the table that compares a text with itself, and
a repetition with that period is a long unbroken piece of it. Following every earlier occurrence of every word would
cost the square of a frequent word's count. So lags are taken by size, from 1, 2, 4, ... to twice that, and a diagonal
only grows where as many words as the largest of these lags recur at once. Of their earlier occurrences only the
nearest matters: inside a repetition it is exactly one period away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionrec.llm.words import mix, run_codes, slices, utf8, word_spans

_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[[9, 10, 11, 12, 13, 32]] = 0
_STEP = np.uint64(0xD1342543DE82EF95)


def _nearest_before(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place: how far back its code last occurred (0: nowhere), and whether it occurs elsewhere at all."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    back, again = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    back[order[1:]] = np.where(same, places[order[1:]] - places[order[:-1]], 0)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return back, again


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Rows of start, length and period of every run, by start and then period.

    ``words`` are the codes of all words of some texts, ``first`` the place of each text's first word and, last, the
    number of words. Only runs of ``shortest`` words or more and ``repeats`` periods or more count; ``repeats`` is at
    least 3, since the recurring words and one period have to fit into a run.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    sizes = np.diff(first)
    end = np.repeat(first[1:], sizes)
    code = mix(words + np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) * _STEP)
    places, recurs = np.arange(len(words)), np.ones(len(words) + 1, bool)
    found = [np.zeros((0, 3), np.int64)]
    lag, longest = 1, int(sizes.max(initial=0))
    while lag * repeats <= longest and len(places):
        # ``code`` stands for ``lag`` words from here on, and now for twice as many.
        places = places[places + 2 * lag <= end[places]]
        places = places[recurs[places] & recurs[places + lag]]
        code[places] = mix(code[places] * _STEP + code[places + lag])
        back, again = _nearest_before(code[places], places)
        on = (back >= lag) & (back < 2 * lag)
        at, back = places[on], back[on]
        begins = np.flatnonzero(np.diff(at, prepend=-2) + abs(np.diff(back, prepend=0)) != 1)
        if len(begins):
            period = back[begins]
            last = at[np.append(begins[1:], len(at)) - 1]
            start = at[begins] - period
            length = last + 2 * lag - start
            enough = (length >= shortest) & (length >= repeats * period)
            found.append(np.stack([start, length, period], 1)[enough])
        recurs[:] = False
        recurs[places[again]] = True
        places = places[again]
        lag *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
             runs: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The texts' words, but for those of a run after its first period, joined by one space; and where each text begins."""
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    text = np.searchsorted(first, kept, "right")
    spaces = ends[kept[:-1][text[1:] == text[:-1]]]
    inside[spaces] = True
    plain = data.copy()
    plain[spaces] = 32
    return plain[inside].tobytes(), np.concatenate([[0], np.cumsum(inside)])[at]


def periodic_runs(documents: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``runs`` lists each stretch of at least ``shortest`` words in which words ``period`` apart are identical, ``repeats``
    or more periods long, that no neighbouring word continues: ``start`` (number of its first word, from 0), ``length`` and
    ``period`` (the smallest), all in words, by start and then period. ``collapsed`` is the text without the words of
    a run after its first period, joined by one space.

    Null and empty texts have no runs and stay empty. Every row gets a result, also repeated ones and those without
    doc_id; other columns are ignored. Texts are read whole, each by itself, and nothing is shuffled.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch["text"])
            for a, b in slices(at):
                data, own = raw[at[a]:at[b]], at[a:b + 1] - at[a]
                starts, ends, first = word_spans(data, own)
                runs = find_runs(run_codes(_VALUE[data], starts), first, shortest, repeats)
                text, begins = _without(data, own, starts, ends, first, runs)
                cuts = np.searchsorted(runs[:, 0], first).astype(np.int32)
                runs[:, 0] -= np.repeat(first[:-1], np.diff(cuts))
                lists = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(
                    [pa.array(c) for c in runs.T.copy()], ["start", "length", "period"]))
                texts = pa.StringArray.from_buffers(b - a, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), lists, texts],
                                                 ["doc_id", "runs", "collapsed"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs`: the number of runs, the longest, and digests of all runs and the rest.

    Of runs with equal length the first counts, then the one with the smaller period. ``exponent_milli`` is how many
    periods it lasts, in thousandths. Without runs the four columns of the longest are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
