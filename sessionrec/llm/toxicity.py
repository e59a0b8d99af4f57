"""Toxicity of texts: a least-squares support vector machine over a subsequence string kernel with Nyström landmarks.

Two words are similar when they share many triples of letters in the same order, near ones counting more than
gapped ones; an insult with inserted or missing characters keeps most of its triples. A text is judged by its most
toxic word and by how many distinct ones speak for toxicity. Because the kernel is a sum over triples, the trained
landmarks fold into one weight per triple, and scoring a word costs the same for any number of landmarks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.words import slices, utf8, word_codes, word_spans
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

#: Distances between the letters of a triple, and the factor for each skipped letter.
GAPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
DECAY = 0.4
LANDMARKS = 1000
#: Letters (bytes) of the word beginnings whose evidence inflected forms share.
BEGINNINGS = (4, 5, 6)
#: Texts that the evidence of a shorter beginning counts for, and the log odds from which a word is as toxic as can be.
PRIOR, MOST_ODDS = 5, 4.0
#: Score from which a word adds to the toxicity of a text that holds a worse one.
SPEAKS = 1.0
_KINDS = 64
_WORD_START = 63

#: Letter classes of UTF-8 bytes: a-z, then bytes of other letters. Class 0 (digits, signs) is skipped.
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 36
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Model:
    """Weights per triple and offset of the word scores; the curve from word scores to a probability."""

    weights: np.ndarray
    offset: float
    curve: np.ndarray


def letters_only(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts without digits and signs, a few MB at a time: bytes, starts and ends of words, first word of each text."""
    raw, at = utf8(texts)
    for first, last in slices(at):
        part, own = raw[at[first]:at[last]], at[first:last + 1] - at[first]
        keep = (_LETTER[part] > 0) | _SPACE[part]
        data = part[keep]
        own = np.concatenate([[0], np.cumsum(keep)])[own]
        yield data, *word_spans(data, own)


def triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Codes of the letter triples of some words by gap: codes, which places hold one, and their weight."""
    width = int((ends - starts).max()) + 1
    place = np.arange(-1, width - 1)
    at = starts[:, None] + place
    letters = np.where(at < ends[:, None], _LETTER[data[np.minimum(at, len(data) - 1)]], 0).astype(np.int32)
    letters[:, 0] = _WORD_START
    for a, b in GAPS:
        if width > a + b:
            third = letters[:, a + b:]
            yield (letters[:, :-a - b] * _KINDS + letters[:, a:-b]) * _KINDS + third, third > 0, DECAY ** (a + b - 2)


def by_length(starts: np.ndarray, ends: np.ndarray, most: int = 1 << 19) -> Iterator[np.ndarray]:
    """Indices of words in runs of similar length, about ``most`` letters each."""
    order = np.argsort(ends - starts, kind="stable")
    at = 0
    while at < len(order):
        step = max(1, most // max(1, int(ends[order[at]] - starts[order[at]]) * 2))
        while step > 1 and (ends - starts)[order[min(at + step, len(order)) - 1]] * step > 2 * most:
            step //= 2
        yield order[at:at + step]
        at += step


def word_scores(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(starts))
    for chosen in by_length(starts, ends):
        total, norm = np.zeros(len(chosen)), np.zeros(len(chosen))
        for codes, held, weight in triples(data, starts[chosen], ends[chosen]):
            total += weight * (model.weights[codes] * held).sum(axis=1)
            norm += weight**2 * held.sum(axis=1)
        scores[chosen] = total / np.sqrt(np.maximum(norm, 1e-9))
    return scores + model.offset


def text_features(model: Model, texts: pa.Array) -> np.ndarray:
    """Per text: the score of its most toxic word, what its distinct toxic words add up to, and its number of words.

    The last two are logarithms.
    """
    out = []
    for data, starts, ends, word in letters_only(texts):
        features = np.zeros((len(word) - 1, 3))
        if len(starts):
            _, one, every = np.unique(word_codes(data, starts), return_index=True, return_inverse=True)
            scores = word_scores(model, data, starts[one], ends[one])
            full = np.flatnonzero(np.diff(word))
            features[full, 0] = np.maximum.reduceat(scores[every], word[full])
            toxic = np.flatnonzero(scores[every] > SPEAKS)
            text = np.searchsorted(word, toxic, "right") - 1
            text, kind = np.divmod(np.unique(text * len(one) + every[toxic]), len(one))
            features[:, 1] = np.log1p(np.bincount(text, scores[kind] - SPEAKS, len(word) - 1))
        features[:, 2] = np.log1p(np.diff(word))
        out.append(features)
    return np.concatenate(out) if out else np.zeros((0, 3))


def _beginning_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each word (``size`` 0) and each beginning of ``size`` letters."""
    for batch in batches:
        counts = {size: (Counter(), Counter()) for size in (0, *BEGINNINGS)}
        labels, at = batch["toxic"].to_pylist(), 0
        for data, starts, ends, word in letters_only(batch["text"]):
            whole = data.tobytes().lower()
            for a, b in zip(word[:-1], word[1:]):
                words = {whole[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())}
                for size, by_label in counts.items():
                    by_label[labels[at] == 1].update({w[:size] for w in words if len(w) >= size} if size else words)
                at += 1
        for size, (clean, toxic) in counts.items():
            heads = list(clean | toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(heads), pa.int32()), pa.array(heads, pa.binary()),
                 pa.array([toxic[h] for h in heads], pa.int64()), pa.array([clean[h] for h in heads], pa.int64())],
                ["size", "head", "toxic", "clean"])


def word_evidence(counts: DataFrame, share: float) -> DataFrame:
    """``word, texts, odds``: how far a word raises the log odds of a toxic text above those of any text.

    The share of toxic texts is smoothed from the shortest beginning to the whole word, each starting from the one
    before, so a rare form inherits what its relatives show and a single text settles nothing.
    """
    words = counts.where("size = 0").select(F.col("head").alias("word"), "toxic", "clean")
    chance = F.lit(share)

    def smoothed(toxic, clean):
        return (toxic + PRIOR * chance) / (toxic + clean + PRIOR)

    for size in BEGINNINGS:
        heads = counts.where(F.col("size") == size).select(
            F.col("head").alias(f"head{size}"), F.col("toxic").alias(f"toxic{size}"), F.col("clean").alias(f"clean{size}"))
        words = words.join(heads, F.substring("word", 1, size) == F.col(f"head{size}"), "left")
        chance = smoothed(*[F.coalesce(f"{label}{size}", F.lit(0)) for label in ("toxic", "clean")])
    chance = smoothed(F.col("toxic"), F.col("clean"))
    return words.select("word", (F.col("toxic") + F.col("clean")).alias("texts"),
                        (F.log(chance / (1 - chance)) - float(np.log(share / (1 - share)))).alias("odds"))


def _kernel_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every triple of every word: the word's index, the triple's code, and its weight in a word of length 1."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    rows, codes, weights = [], [], []
    for chosen in by_length(starts, ends):
        for code, held, weight in triples(data, starts[chosen], ends[chosen]):
            row, _ = np.nonzero(held)
            rows.append(chosen[row]), codes.append(code[held]), weights.append(np.full(len(row), weight))
    row, code, weight = map(np.concatenate, (rows, codes, weights))
    norm = np.sqrt(np.bincount(row, weight**2, len(words)))
    return row, code, weight / norm[row]


class Landmarks:
    """Some words, and how similar others are to each of them."""

    def __init__(self, words: list[bytes]):
        row, code, weight = _kernel_features(words)
        self.known, column = np.unique(code, return_inverse=True)
        self.basis = np.zeros((len(self.known), len(words)), np.float32)
        np.add.at(self.basis, (column, row), weight)
        self.place = np.full(_KINDS**3, -1)
        self.place[self.known] = np.arange(len(self.known))

    def near(self, words: list[bytes]) -> np.ndarray:
        """A row per word: its similarity to every landmark, and a 1."""
        row, code, weight = _kernel_features(words)
        shared = np.flatnonzero(self.place[code] >= 0)
        shared = shared[np.argsort(row[shared], kind="stable")]
        column, weight = self.place[code[shared]], weight[shared].astype(np.float32)
        cuts = np.searchsorted(row[shared], np.arange(len(words) + 1))
        out = np.ones((len(words), self.basis.shape[1] + 1), np.float32)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            out[i, :-1] = weight[a:b] @ self.basis[column[a:b]]
        return out


def _normal_equations(marks: list[bytes]):
    """One row per task: the sums over its words that the least-squares fit needs, as a matrix with one column more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks, total = None, None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                landmarks = landmarks or Landmarks(marks)
                x = landmarks.near(part["word"].to_pylist())
                odds = np.clip(part["odds"].to_numpy(), 0, MOST_ODDS)
                cost = part["texts"].to_numpy() * (1 + odds)
                sums = (x * cost[:, None].astype(np.float32)).T @ np.hstack([x, odds[:, None].astype(np.float32)])
                total = sums.astype(np.float64) if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for sums in batch["sums"]:
            part = np.frombuffer(sums.as_buffer())
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def fit_words(words: DataFrame, marks: list[bytes], reach: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights per triple and offset of a machine that scores words by their evidence; those without any near 0.

    Every word of ``words`` (word, texts, odds) takes part, weighing as many texts as hold it and more with its log
    odds. Tasks sum over their words and one adds up the sums, so the driver holds a matrix of landmarks whatever the
    number of words.
    """
    tasks = words.count() // 50_000 + 1
    sums = words.repartition(tasks).mapInArrow(_normal_equations(marks), "sums binary").repartition(1).mapInArrow(
        _add_up, "sums binary").first()["sums"]
    sums = np.frombuffer(sums).reshape(len(marks) + 1, len(marks) + 2)
    landmarks = Landmarks(marks)
    ridge = np.zeros((len(marks) + 1, len(marks) + 1))
    ridge[:-1, :-1] = landmarks.near(marks)[:, :-1]
    ridge += 1e-5 * reach * np.eye(len(ridge))
    w = np.linalg.solve(reach * sums[:, :-1] + ridge, reach * sums[:, -1])
    table = np.zeros(_KINDS**3, np.float32)
    table[landmarks.known] = landmarks.basis @ w[:-1]
    return table, float(w[-1])


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression from text features to the probability of a toxic label."""
    x, w = np.hstack([features, np.ones((len(features), 1))]), np.zeros(features.shape[1] + 1)
    ridge = np.diag([0.01] * features.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
        w = w - step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(documents: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Model | None:
    """Fit the model on the documents that ``labels`` (doc_id, toxic) marks.

    At most ``most_labels`` labelled rows are used, chosen by a hash of doc_id. Every word of their texts is learned
    from, with its smoothed log odds as evidence. The landmarks are the words with the most evidence and the most
    frequent ones without any.
    Returns None when the labels hold no clean or no toxic texts, or no words to learn from.
    """
    spark = documents.sparkSession
    chosen = (labels.select(F.col("doc_id").alias("labelled"), "toxic").where("labelled is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(most_labels))
    texts = materialize(documents.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic"), spark, "labelled_texts")
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    counts = materialize(texts.mapInArrow(_beginning_counts, "size int, head binary, toxic long, clean long").groupBy(
        "size", "head").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), spark, "word_counts")
    words = materialize(word_evidence(counts, size[1] / (size[0] + size[1])), spark, "word_evidence")
    toxic = words.where("odds > 0").orderBy(F.desc("odds"), "word").limit(LANDMARKS // 2).collect()
    clean = words.where("odds <= 0").orderBy(F.desc("texts"), F.xxhash64("word")).limit(LANDMARKS // 2).collect()
    if not toxic or not clean:
        return None
    model = Model(*fit_words(words, [bytes(r["word"]) for r in toxic + clean]), np.zeros(4))

    def rate(batches):
        for batch in batches:
            f = text_features(model, batch["text"])
            yield pa.RecordBatch.from_arrays([*map(pa.array, f.T.copy()), batch["toxic"].cast(pa.float64())],
                                             ["top", "sum", "length", "toxic"])

    rated = np.array(texts.mapInArrow(rate, "top double, sum double, length double, toxic double").collect())
    model.curve = _fit_curve(rated[:, :-1], rated[:, -1])
    return model


def toxicity(text: Column, model: Model | None) -> Column:
    """Probability (0 to 1) that a text is toxic. Only the text counts.

    Null and empty texts have no words and score near 0; without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = text_features(model, texts)
        values = np.hstack([features, np.ones((len(features), 1))]) @ model.curve
        return pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))))

    return score(text)


def drop_toxic(documents: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return documents.where(toxicity(F.col("text"), model) < threshold)


def held_out(doc_id) -> Column:
    """A third of all documents, by a checksum of doc_id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), train(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
