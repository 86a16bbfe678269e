"""Toxicity from the most insulting word of a text.

Words are compared by a subsequence string kernel: two words are alike when they
share triples of characters in the same order, with gaps up to a bound, so that
``i-d-i.o*t`` and a stem with a new ending stay close to what was learned. A
support vector machine is trained in the space that a few landmark words span
(Nyström's method). Labels belong to texts, not words: an insult is the word of
a toxic text that the machine itself finds worst, while every word of a clean
text is harmless. The trained machine is one weight per hashed triple.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.grams import letters_of, patterns, per_word
from snaptrail.llm.texts import WordTable, map_texts

BITS, DECAY = 17, 0.6
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
SPACED = re.compile(rb"(?<!\S)(?:\S ){2,}\S(?!\S)")


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word, bucket, value`` of every gapped triple, scaled to length 1 per word."""
    points, owner = letters_of(words, bare=True)
    parts = [(owner[at], hashed, np.full(len(at), DECAY ** (offsets[-1] - 2)))
             for offsets in TRIPLES for at, hashed in [patterns(points, offsets, BITS)]]
    word, bucket, value = map(np.concatenate, zip(*parts))
    length = np.sqrt(per_word(word, value * value, len(words)))
    return word, bucket, value / np.maximum(length[word], 1e-9)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, and letters that are set apart by blanks joined to words."""
    words = text.split()
    if spaced := SPACED.findall(text):
        words += [s.replace(b" ", b"") for s in spaced]
    return words


class Kernel:
    """The subsequence kernel against landmark words, as features of Nyström's method."""

    def __init__(self, landmarks: list[bytes]):
        word, bucket, value = triples(landmarks)
        self.used, row = np.unique(bucket, return_inverse=True)
        self.z = np.zeros((len(self.used) + 1, len(landmarks)), np.float32)  # the last row is for other triples
        np.add.at(self.z, (row, word), value)
        self.row = np.full(1 << BITS, len(self.used), np.int32)
        self.row[self.used] = np.arange(len(self.used))
        values, vectors = np.linalg.eigh((self.z.T @ self.z).astype(np.float64))
        keep = values > 1e-6
        self.root = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)

    def features(self, words: list[bytes], at_once: int = 500) -> np.ndarray:
        out = np.zeros((len(words), self.z.shape[1]), np.float32)
        for i in range(0, len(words), at_once):
            word, bucket, value = triples(words[i:i + at_once])
            known = np.flatnonzero(self.row[bucket] < len(self.used))
            known = known[np.argsort(word[known], kind="stable")]
            if len(known):
                seen, first = np.unique(word[known], return_index=True)
                rows = self.z[self.row[bucket[known]]] * value[known, None].astype(np.float32)
                out[i + seen] = np.add.reduceat(rows, first)
        return out @ self.root

    def weights(self, w: np.ndarray) -> np.ndarray:
        """The machine ``w`` over features, as one weight per hashed triple."""
        out = np.zeros(1 << BITS, np.float32)
        out[self.used] = self.z[:-1] @ (self.root @ w)
        return out


def machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps;
    the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        a, c = x[active], cost[active]
        h = (a * c[:, None]).T @ a + ridge * np.eye(x.shape[1])
        new = np.linalg.solve(h, a.T @ (c * y[active]))
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def learn(bags: pa.ChunkedArray, toxic: np.ndarray, landmarks: int = 200, rounds: int = 3, harmless_words: int = 20_000):
    """``(weights, offset, slope, shift)`` from lists of the distinct words of labelled texts.

    Training starts from a sample of ``harmless_words`` words of texts that aren't toxic and
    adds those that look worst in each round."""
    if toxic.all() or not toxic.any():
        return np.zeros(1 << BITS, np.float32), 0.0, 0.0, 4.0 if toxic.any() else -4.0
    sizes = pc.list_value_length(bags).to_numpy()
    words = pc.list_flatten(bags).combine_chunks().dictionary_encode()
    vocabulary, at = words.dictionary.to_pylist(), words.indices.to_numpy()
    doc = np.repeat(np.arange(len(bags)), sizes)
    bad = np.bincount(at, toxic[doc], len(vocabulary))
    good = np.bincount(at, ~toxic[doc], len(vocabulary))
    # how much more often toxic texts hold a word, counted once it recurs
    odds = np.log((bad + 0.1) / toxic.sum()) - np.log((good + 0.1) / (~toxic).sum()) + np.log1p(bad)
    rng = np.random.default_rng(3)
    top = np.argsort(-odds, kind="stable")[:landmarks * 3 // 4]
    usual = np.argsort(-good, kind="stable")[:landmarks // 4]
    kernel = Kernel([vocabulary[i] for i in {*top.tolist(), *usual.tolist()}])
    worth = odds
    harmless = np.flatnonzero(good > 0)
    negatives = rng.permutation(harmless)[:harmless_words]
    for _ in range(rounds):
        order = np.lexsort((-worth[at], doc))  # the worst word of each text comes first
        first = order[np.searchsorted(doc[order], np.flatnonzero((sizes > 0) & toxic))]
        insults = np.setdiff1d(at[first], harmless[good[harmless] > bad[harmless]])
        chosen = np.concatenate([insults, negatives])
        y = np.concatenate([np.ones(len(insults)), -np.ones(len(negatives))])
        cost = np.where(y > 0, 1 / max(len(insults), 1), 5 / len(negatives)) * 10
        w = machine(kernel.features([vocabulary[i] for i in chosen]), y, cost)
        weights, offset = kernel.weights(w[:-1]), w[-1]
        worth = word_values(vocabulary, weights) + offset
        # harmless words that look worst are added to the next round
        negatives = np.union1d(negatives, harmless[np.argsort(-worth[harmless])[:5_000]])
        negatives = np.setdiff1d(negatives, insults)
    worst = np.full(len(bags), -1.5)
    np.maximum.at(worst, doc, worth[at])
    slope, shift = calibrate(worst, toxic)
    return weights, offset, slope, shift


def calibrate(value: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the threshold that errs least."""
    order = np.argsort(value)
    wrong = np.concatenate([[0], np.cumsum(np.where(toxic[order], 1, -1))]) + (~toxic).sum()
    cut = np.flatnonzero(wrong == wrong.min())
    cut = cut[len(cut) // 2]
    ends = np.concatenate([[value.min() - 1], value[order], [value.max() + 1]])
    return 6.0, -6.0 * (ends[cut] + ends[cut + 1]) / 2


def word_values(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    out = np.empty(len(words))
    for i in range(0, len(words), 20_000):
        part = words[i:i + 20_000]
        word, bucket, value = triples(part)
        out[i:i + 20_000] = per_word(word, weights[bucket] * value, len(part))
    return out


def labelled_words(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``toxic, words`` of about ``per_label`` texts for each label: their distinct words."""
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = known.groupBy(F.col("toxic").alias("_toxic")).agg((per_label / F.count("*")).alias("_share"))
    chosen = known.join(share, F.col("toxic") == F.col("_toxic")).where(
        F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_003)) < F.col("_share") * 1_000_003)
    # twice per_label ids at most, so no text has to move to meet its label
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    return map_texts(texts, lambda: lambda ts: {"words": [list(set(tokens(t))) for t in ts]},
                     "words array<binary>", keep=("toxic",))


def score(docs: DataFrame, model: tuple) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text; one without words gets
    the score of a harmless word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, offset, slope, shift = shared.value
        table = WordTable(lambda words: word_values(words, weights).astype(np.float32))

        def work(texts):
            words = [tokens(t) for t in texts]
            starts = np.cumsum([0, *map(len, words)])
            worst = np.full(len(texts), -1.5)
            flat = [w for part in words for w in part]
            if flat:
                at = table.look_up(flat)
                full = np.diff(starts) > 0
                worst[full] = np.maximum.reduceat(table.rows[at], starts[:-1][full]) + offset
            p = 1 / (1 + np.exp(-np.clip(slope * np.maximum(worst, -1.5) + shift, -30, 30)))
            return {"score": p, "predicted": (p >= 0.5).astype(np.int32)}
        return work

    return map_texts(docs, make, "score double, predicted int")


def toxic_documents(spark: SparkSession, root: str, per_label: int = 2500) -> DataFrame:
    """Toxicity of every document under ``root``. A fifth of the documents, those
    whose id has a CRC-32 of remainder 0, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = labelled_words(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held), per_label).toArrow()
    model = learn(rows["words"], rows["toxic"].to_numpy() == 1)
    return score(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted")
