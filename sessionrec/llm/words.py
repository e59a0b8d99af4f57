"""Words of whole texts as arrays of 64-bit codes, for the operators that run numpy inside tasks.

A word is a run of bytes other than space and 0x09-0x0D. Texts are handled as UTF-8, A-Z count as a-z,
and equal words get equal codes in every task, so codes can be compared across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_VALUE[_IS_SPACE] = 0
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit codes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _RADIX), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more entry than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``SLICE_BYTES``, so that working memory follows the longest text only."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's first word (one more entry than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] |= inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[edges - 1] |= inside[edges - 1]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at)


def run_codes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A code for the values from each start to the next, the same wherever the run stands; zeros do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers_up_to(len(values))
    return mix(np.add.reduceat(values * up[:len(values)], starts) * down[starts])


def word_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A code for each word, whatever the case of A-Z."""
    return run_codes(_VALUE[data], starts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct codes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    raw, at = utf8(texts)
    for first, last in slices(at):
        data, own = raw[at[first]:at[last]], at[first:last + 1] - at[first]
        starts, _, word = word_spans(data, own)
        codes = word_codes(data, starts)
        runs = np.zeros(len(codes), np.uint64)
        for k in range(width):
            rest = max(0, len(codes) - k)
            runs[:rest] = runs[:rest] * _RADIX + codes[k:]
        runs = mix(runs)
        for a, b in zip(word[:-1].tolist(), word[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = 0
                for code in codes[a:b].tolist():
                    whole = (whole * int(_RADIX) + code + 1) % (1 << 64)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
