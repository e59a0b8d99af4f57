"""Token ids of whole texts under a byte-level BPE vocabulary, encoding each distinct pre-token once.

The vocabulary splits texts into pre-tokens (a word with the space before it, a number, a run of signs, white space)
and merges pieces only inside them. Most pre-tokens recur, so a task finds them with array operations, encodes
the distinct ones and looks the others up.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from sessionrec.llm.words import run_codes, slices, utf8

_SPACE, _LETTER, _NUMBER, _SIGN, _BREAK = range(5)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Distinct pre-tokens that a worker remembers between batches.
REMEMBERED = 300_000


@functools.cache
def _kinds() -> np.ndarray:
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(i))[0], _SIGN)
                      for i in range(0x110000)], np.uint8)
    kinds[_WHITE] = _SPACE
    return kinds


def split_points(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where pre-tokens start. ``chars`` are code points; at ``breaks`` stand the marks between texts."""
    kind = _kinds()[chars]
    kind[breaks] = _BREAK
    start = np.ones(len(chars) + 3, bool)
    start[1:len(chars)] = kind[1:] != kind[:-1]
    start[breaks] = True
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & (kind[1:] != _BREAK))
    start[last] = True
    start[last[chars[last] == 32] + 1] = False
    # English endings stay with their apostrophe: 's 't 'm 'd 're 've 'll
    quote = np.flatnonzero((chars[:-1] == 39) & start[:len(chars) - 1] & (kind[1:] == _LETTER))
    one, two = chars[quote + 1], chars[np.minimum(quote + 2, len(chars) - 1)]
    short = np.isin(one, [115, 116, 109, 100])
    long = ((np.isin(one, [114, 118]) & (two == 101)) | ((one == 108) & (two == 108))) & (quote + 2 < len(chars))
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start[:len(chars)])


class Encoder:
    """The vocabulary of one tokenizer file, with the pre-tokens seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        splitter = described["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or described["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without normalizer are supported")
        self.whole = Tokenizer.from_file(path)
        self.special = [t["content"] for t in described["added_tokens"]]
        # Vocabulary entries write each byte as one printable character: itself, or the next one from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in entry): i for entry, i in described["model"]["vocab"].items()
                 if entry not in self.special}
        self.encode = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.known: dict[int, object] = {}

    def _each(self, texts: pa.Array, keep) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Per slice of texts: what ``keep`` makes of each distinct pre-token, each pre-token's place there, and
        each text's first pre-token (one more than texts). The marks between texts count as empty pre-tokens."""
        _, at = utf8(texts)
        for first, last in slices(at):
            part = texts[first:last].fill_null("").to_pylist()
            joined = "\n".join(part) + "\n"
            chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(t) + 1 for t in part]) - 1
            starts = split_points(chars, ends)
            codes = run_codes(chars.astype(np.uint64) + np.uint64(1), starts)
            marks = np.searchsorted(starts, ends)
            codes[marks] = 0
            distinct, one, place = np.unique(codes, return_index=True, return_inverse=True)
            stops = np.append(starts, len(chars))[one + 1].tolist()
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = []
            for code, a, b in zip(distinct.tolist(), starts[one].tolist(), stops):
                if code not in self.known:
                    self.known[code] = keep(self.encode(joined[a:b]) if code else [])
                found.append(self.known[code])
            yield found, place, np.concatenate([[0], marks + 1])

    def _special(self, texts: pa.Array) -> dict[int, list[int]]:
        """Ids of the texts that hold a special token's string, which the library cuts out before it splits."""
        held = np.zeros(len(texts), bool)
        for token in self.special:
            held |= pc.match_substring(texts.fill_null(""), token).to_numpy(zero_copy_only=False)
        return {int(i): self.whole.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(held)}

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens per text, from the number of pieces of each distinct pre-token."""
        out = [np.add.reduceat(np.array(sizes)[place], first[:-1]) for sizes, place, first in self._each(texts, len)]
        total = np.concatenate(out) if out else np.zeros(0, np.int64)
        for i, ids in self._special(texts).items():
            total[i] = len(ids)
        return total

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids per text."""
        special, at = self._special(texts), 0
        for found, place, first in self._each(texts, lambda ids: np.array(ids, np.uint32).tobytes()):
            sizes = np.array([len(x) for x in found]) // 4
            flat, begin = np.frombuffer(b"".join(found), np.uint32), np.cumsum(sizes) - sizes
            size = sizes[place]
            end = np.cumsum(size)
            every = flat[np.arange(end[-1]) + np.repeat(begin[place] - end + size, size)]
            edge = np.concatenate([[0], end])[first]
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                yield np.array(special[at], np.uint32) if at in special else every[a:b]
                at += 1


@functools.lru_cache(maxsize=2)
def encoder(path: str, use: str) -> Encoder:
    """The worker's encoder for a tokenizer file; ``use`` keeps what counts and ids remember apart."""
    return Encoder(path)
