"""The corpus operators on small rows made for the tests, against plain Python over the same rows.

The texts, pages and labels here are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionrec.llm import toxicity
from sessionrec.llm.components import connected_components
from sessionrec.llm.exact_duplicates import exact_duplicates
from sessionrec.llm.mixing import mix_sources, mixed_copies
from sessionrec.llm.near_duplicates import near_duplicates
from sessionrec.llm.nearest_vectors import hilbert_keys, nearest_vectors
from sessionrec.llm.packing import best_fit, improve, least_bins, pack_documents
from sessionrec.llm.pieces import Encoder
from sessionrec.llm.sharding import shard_by_bytes
from sessionrec.llm.token_counts import count_tokens
from sessionrec.llm.url_filters import judge_urls, page_links

WORD = re.compile("[^\x20\x09-\x0D]+")
# Extra columns carry the names that the operators add.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, score string, kept string, "
          "shard string, copies string, key string, part string, name string")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeèñß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 40, 90, 300, 5000, 9000)]
    out = [None, "", " \n\t ", "x", *base, *base[3:6], base[7].replace(" ", "\n"), base[3].upper(), "a" * 40_000]
    for text in base[3:6] * 6:
        changed = text.split()
        for _ in range(rng.randint(1, 1 + len(changed) // 25)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        out.append(" ".join(changed))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, [None, "b", "a"][i % 3], None, *["other"] * 8) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_are_named_by_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 7), (9, 9), (None, 1)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert found == {i: 100 for i in range(100, 141)} | {3: 3, 7: 3}


def test_near_duplicates_match_all_pairs(documents, texts, none):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(rows) == len(texts) and near_duplicates(none).count() == 0


def test_exact_duplicates_match_plain_comparison(documents, texts, none):
    plain = {i: re.sub("[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    expected = {}
    for i in texts:
        group = [j for j in texts if plain[j] == plain[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        expected[i] = (keep, len(group), keep == i, hashlib.sha256(plain[i].encode()).hexdigest())
    rows = exact_duplicates(documents.union(documents.where("false"))).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == expected
    assert exact_duplicates(none).count() == 0


def test_tokens_match_the_library(documents, texts, tokenizer, none):
    library = Tokenizer.from_file(tokenizer)
    parts = ["'s", "'ll", "'", "r", " ", "  ", "\n", "a", "Ü", "12", "½", "!", "<|endoftext|>", " ", "\u0085", "漢", "👍🏽", "\x1c"]
    rng = random.Random(1)
    odd = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    expected = [library.encode(t, add_special_tokens=False).ids for t in odd]
    assert [ids.tolist() for ids in Encoder(tokenizer).ids(pa.array(odd))] == expected
    counted = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(documents, tokenizer).collect()}
    assert counted == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in texts.items()}
    assert count_tokens(none, tokenizer).count() == 0


def test_packed_pieces_rebuild_every_document(documents, texts, tokenizer, none):
    library = Tokenizer.from_file(tokenizer)
    rows = sorted(pack_documents(documents, tokenizer).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    ends = {}
    for r in rows:
        ids = np.array(library.encode(texts[r["doc_id"]] or "").ids + [2], "<u4")[r["start"]:r["start"] + r["length"]]
        assert r["start"] == ends.get(r["doc_id"], 0) and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        ends[r["doc_id"]] = r["start"] + r["length"]
    assert ends == {i: len(library.encode(t or "").ids) + 1 for i, t in texts.items()}
    fill = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 1024
    assert pack_documents(none, tokenizer).count() == 0


def test_local_search_empties_a_bin():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # best fit needs four bins of 10, three are enough
    start = best_fit(lengths, 10)
    bins = improve([[1, 3], [0, 5], [2, 4], [6]], lengths, 10)
    for packed in (start, bins):
        assert sorted(i for b in packed for i in b) == list(range(7))
        assert all(sum(lengths[i] for i in b) <= 10 for b in packed)
    assert len(bins) == 3


@pytest.mark.parametrize("lengths", [[600] * 50_000, [300] * 50_000, [100, 340, 584] * 15_000])
def test_many_pieces_of_few_lengths_are_packed_at_once(lengths):
    bins = improve(best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 1024
    assert len(bins) == least_bins(lengths, 1024)


def test_no_packing_needs_fewer_bins_than_the_bound():
    rng = random.Random(6)
    for _ in range(300):
        lengths = [rng.randint(1, 12) for _ in range(6)]
        found = {len(best_fit([lengths[i] for i in order], 12)) for order in [range(6)]}
        fewest = next(n for n in range(1, 7) if fits(lengths, [12] * n))
        assert least_bins(lengths, 12) <= fewest <= min(found)


def fits(lengths, rooms):
    """Whether the pieces fit, by trying every bin for each."""
    return not lengths or any(
        room >= lengths[0] and fits(lengths[1:], [*rooms[:k], room - lengths[0], *rooms[k + 1:]]) for k, room in enumerate(rooms))


def test_shards_are_contiguous_and_even(documents, texts, none):
    rows = sorted(shard_by_bytes(documents, 4).collect())
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}
    total = sum(r["size"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        mine = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in mine] == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= max(r["size"] for r in rows)
    assert shard_by_bytes(none).count() == 0


def test_sources_reach_their_targets(documents, texts, none):
    rows = mix_sources(documents).collect()
    source = {i: [None, "b", "a"][i % 3] for i in texts}
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    for name in ("a", "b", None):
        mine = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in mine)
        assert mine[0]["target"] <= 3 * mine[0]["source_size"]
    assert sum({source[r["doc_id"]]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mix_sources(none).count() == 0


def test_every_row_is_mixed_by_itself(spark):
    rows = [(None, "one two", "a"), (None, "three", None), (5, "four " * 4, "a"), (5, "five", "b"), (5, "five", "b"), (6, None, "b")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, source string, row string, copies string")
    mixed = mixed_copies(docs)
    assert mixed.columns == docs.columns
    counted = sum(r["copies"] for r in mix_sources(docs).collect())
    found = [tuple(r)[:3] for r in mixed.collect()]
    assert len(found) == counted and set(found) <= set(rows) and (None, "three", None) in found
    assert mixed_copies(docs.where("false")).count() == 0


def test_urls_without_a_scheme_are_no_aliases(spark):
    pages = spark.createDataFrame([(1, "odd", "<link rel=canonical href=http://b.com/de/1>"), (2, "other", None)],
                                  "page_id long, url string, html string")
    assert {r["verdict"] for r in judge_urls(pages, page_links(pages)).collect()} == {"allow"}


def test_of_equal_rows_one_is_kept(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "ab"), (3, "c"), (3, "c"), (4, "d")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == [
        (1, 1, 4)] * 3 + [(2, 1, 4), (3, 3, 2), (3, 3, 2), (4, 4, 1)]
    assert sorted(r["doc_id"] for r in found if r["kept"]) == [1, 3, 4]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/1", "<link rel='canonical' href='/2'>"),
        (2, "http://A.net/2#top", '<meta http-equiv="refresh" content="0; url=https://m.b.com/de/9">'),
        (3, "http://c.net/1", '<link rel=canonical href="http://b.com/de/1"><link rel=canonical href="http://d.org/">'),
        (4, "https://x.example.org/en/12?q", None), (5, "no url", ""), (6, None, None), (7, "http://notcom/de/", "<body><link rel=canonical href=http://b.com/de/1>"),
    ], "page_id long, url string, html string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, page_links(pages)).collect()}
    assert rows == {
        1: ("a.net", "/1", None, "block"), 2: ("a.net", "/2", None, "block"), 3: ("c.net", "/1", None, "allow"),
        4: ("x.example.org", "/en/12", "example.org/en/1", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("notcom", "/de/", None, "allow")}


def test_links_after_a_script_or_comment_that_names_the_body_tag_count(spark):
    link = "<link rel=canonical href=http://b.com/de/1>"
    pages = spark.createDataFrame([
        (1, "http://a.net/1", f"<head><script>write('<body>')</script>{link}<body>"), (2, "http://a.net/2", f"<!-- <body> -->{link}"),
        (3, "http://a.net/3", f"<head><!-- {link} --><body>{link}")], "page_id long, url string, html string")
    assert sorted(r["a"] for r in page_links(pages).collect()) == ["http://a.net/1", "http://a.net/2"]


def test_double_vectors_keep_their_precision(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0 + 1e-12, 1.0]), (2, [1.0 + 2e-12, 1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 2)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(2, 1.0 + 2e-12), (1, 1.0 + 1e-12)]


def test_nearest_vectors_match_a_full_scan(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 12)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [1.0])]
    found = {}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    y, expected = x.astype(np.float64), {}
    for q in range(0, 700, 20):
        scores = (y[q] * y).sum(axis=1)
        expected[q] = [int(i) for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
    assert found == expected
    assert nearest_vectors(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_the_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choice("aeionrstl") for _ in range(rng.randint(2, 8))) for _ in range(600)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(["grumphead", "blockwit"])  # insults invented for the test
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_holds_for_unseen_texts_and_disguised_words(spark, labelled):
    model = toxicity.train(labelled.drop("toxic"), labelled.where("doc_id < 400").select("doc_id", "toxic"))
    rated = labelled.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["toxic"] == 1) for r in rated]) > 0.95
    odd = spark.createDataFrame([("you grum-phead",), ("you blockxwit",), ("",), (None,), ("a note",)], "text string")
    scores = [r[0] for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:])
    assert toxicity.train(labelled.drop("toxic"), labelled.where("false").select("doc_id", "toxic")) is None


def test_toxicity_learns_inflected_and_rare_insults_that_clean_texts_also_hold(spark, labelled):
    rng, rows = random.Random(3), []
    for r in labelled.where("toxic = 0").orderBy("doc_id").collect():
        words, toxic = r["text"].split(), int(r["doc_id"] % 8 == 1)
        if toxic or r["doc_id"] % 50 == 2:  # an insult invented for the test, in a new form each time
            words[rng.randrange(60)] = "zugrump" + "".join(rng.choice("aeionrstl") for _ in range(4))
        rows.append((r["doc_id"], " ".join(words), toxic))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(texts.drop("toxic"), texts.where("doc_id < 400").select("doc_id", "toxic"))
    assert model is not None
    rated = texts.where("doc_id >= 400").select("text", "toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert min(r["score"] for r in rated if r["toxic"]) > max(r["score"] for r in rated if "zugrump" not in r["text"])


def test_the_pipeline_keeps_columns_and_drops_copies(spark, documents, texts, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, sizes = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        docs = docs.persist()
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[0] == len(texts) and sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_each_row_of_a_repeated_doc_id_is_judged_by_itself(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    docs = spark.createDataFrame(
        [(1, one), (1, one), (2, two), (3, two), (3, three), (None, one), (4, three + " end"), (4, "alone")], "doc_id long, text string")
    exact = corpus_pipeline.remove_copies(spark, docs, "")
    assert sorted(map(tuple, exact.where("doc_id is not null").collect())) == [
        (1, one), (2, two), (3, three), (4, "alone"), (4, three + " end")]
    near = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert sorted(map(tuple, near.where("doc_id is not null").collect())) == [(1, one), (2, two), (3, three), (4, "alone")]
    assert exact.where("doc_id is null").count() == near.where("doc_id is null").count() == 1
