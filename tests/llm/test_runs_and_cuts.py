"""Repeated runs, fill-in-the-middle examples and personal data on small texts made for the tests, against plain Python.

Names, numbers and addresses here are invented.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionrec.llm.fill_in_middle import BlockTree, fill_in_middle, restore
from sessionrec.llm.periodic_runs import periodic_runs, summarize_runs
from sessionrec.llm.personal_data import personal_data

WORD = re.compile("[^\x20\x09-\x0D]+")
# Extra columns carry the names that the operators add.
SCHEMA = "doc_id long, text string, runs string, spans string, form string, output string, source string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, *["other"] * 5) for i, t in texts], SCHEMA).repartition(3)


def slow_runs(words, shortest=6, repeats=4):
    """Every run by comparing the text with itself at every distance; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(shortest, repeats * q):
                found.setdefault((start, i - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_a_comparison_at_every_distance(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a A " * 9, "é é " * 7, "x " * 3000]
    for _ in range(400):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 20))]
        words += (unit * 9)[:rng.randint(0, 9 * len(unit))] + [rng.choice("abcd") for _ in range(rng.randint(0, 20))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words * rng.choice([1, 1, 1, 5])))
    rows = [*enumerate(texts), (None, "b " * 8), (7, texts[7])]
    seen = periodic_runs(table(spark, rows)).collect()
    assert len(seen) == len(rows)
    expected = dict(rows)
    for r in seen:
        words = WORD.findall(expected[r["doc_id"]] or "")
        runs = slow_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(table(spark, rows).where("false")).count() == 0


def test_the_longest_run_is_reported_first_of_equals(spark):
    text = "a a a a a a x b b b b b b"
    row = summarize_runs(periodic_runs(table(spark, [(1, text)]))).first()
    assert row[1:6] == (2, 0, 6, 1, 6000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a x b").hexdigest()
    assert summarize_runs(periodic_runs(table(spark, [(1, None)]))).first()[1:6] == (0, None, None, None, None)


def test_the_block_tree_finds_every_unit():
    data = np.frombuffer("añb漢 c👍d".encode() * 300, np.uint8)
    starts = (data & 0xC0) != 0x80
    tree = BlockTree(starts, starts)
    byte, points = tree.find(np.arange(starts.sum() + 1))
    assert byte.tolist() == [*np.flatnonzero(starts).tolist(), len(data)]
    assert points.tolist() == list(range(starts.sum() + 1))


@pytest.mark.parametrize("unit", ["character", "word"])
def test_examples_are_cut_where_the_hash_says_and_restore_exactly(spark, unit):
    texts = [None, "", "x", " two words ", "a<S>b", "ends with <P", "漢字 und ß\n\n" * 90, "👍 " * 700, "<P>", "<M" * 9]
    rows = [*enumerate(texts * 30), (None, "no name"), (6, texts[6])]
    examples = fill_in_middle(table(spark, rows), unit=unit)
    out = examples.withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows) and {r["form"] for r in out} == {"plain", "psm", "spm"}
    for r in out:
        text = dict(rows)[r["doc_id"]] or ""
        assert r["back"] == text
        name = "" if r["doc_id"] is None else r["doc_id"]
        digest = hashlib.sha256(f"1:{name}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        units = list(text) if unit == "character" else re.findall(r"^[\s]+|\S+\s*", text)
        cuts = sorted(x % (len(units) + 1) for x in h[:2])
        assert r["n_units"] == len(units)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert r["form"] == "plain" and r["prefix_chars"] is r["middle_chars"] is None and r["output"] == text
            continue
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in zip([0, *cuts], [*cuts, len(units)]))
        assert r["form"] == ("spm" if h[3] % 100 < 20 else "psm")
        assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
        assert r["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r["form"] == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert fill_in_middle(table(spark, rows).where("false")).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_plain_kinds_match_their_patterns_everywhere(spark):
    rng = random.Random(4)
    parts = ["a", "@", ".", "b.c", "1", "25", "255.", "0.0", " ", "-", "+4", "(", "_", "é", "👍", "\n", "4111 1111 1111 1111",
             "x@y.zz", "+49 30 555 0100", "10.0.0.1", "%", "..", "order "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "1" * 9_000, "a" * 9_000 + "@", "a@b" + ".c" * 20_000, "1 " * 9_000, "a@b.cc, " * 1500, "1.2.3." * 5000]
    rows = [*enumerate(texts), (None, "x@y.zz"), (1, texts[1])]
    seen = personal_data(table(spark, rows)).collect()
    assert len(seen) == len(rows)
    for r in seen:
        text = dict(rows)[r["doc_id"]] or ""
        expected = [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [tuple(s)[:4] for s in r["spans"] if s["kind"] in PLAIN] == expected
        assert all(text[s["start"]:s["end"]] == s["value"] and 50 <= s["score"] <= 100 for s in r["spans"])
    assert personal_data(table(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("text, kind, value", [
    ("pay to DE89 3704 0044 0532 0130 00 today", "iban", "DE89 3704 0044 0532 0130 00"),
    ("GB82WEST12345698765432", "iban", "GB82WEST12345698765432"),
    ("GB82WEST12345698765433", None, None),
    ("call (407) 555-7710 now", "national_phone", "(407) 555-7710"),
    ("order 407-555-7710", None, None),
    ("phone +1 (407) 555-7710", "phone", "+1 (407) 555-7710"),
    ("SSN: 123-45-6789", "social_security", "123-45-6789"),
    ("SSN: 000-45-6789", None, None),
    ("part 123-45-6789", None, None),
])
def test_checksums_and_words_nearby_decide(spark, text, kind, value):
    spans = personal_data(table(spark, [(1, text)])).first()["spans"]
    assert [(s["kind"], s["value"]) for s in spans] == ([(kind, value)] if kind else [])
