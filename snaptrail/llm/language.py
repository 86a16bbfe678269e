"""Language identification from character n-grams.

A sparse multinomial logistic regression over hashed TF-IDF character n-grams of
orders 1 to 3 within words, trained with follow-the-regularised-leader (L1 keeps
most weights at zero, L2 keeps the rest small) and calibrated by a temperature.
Term frequencies are shares of a text's n-grams, so a text's logits are the sum
over its words of numbers that are computed once per distinct word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.grams import letters_of, patterns, per_word
from snaptrail.llm.texts import WordTable, all_words, map_texts, sums

BITS, ORDERS, SCALE = 15, ((0,), (0, 1), (0, 1, 2)), 20.0
UNKNOWN = "und"


def gram_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, buckets, counts``: the hashed n-grams of each whole text."""
    def make():
        def count(text):
            points, _ = letters_of(text.split())
            hashed = np.concatenate([patterns(points, order, BITS)[1] for order in ORDERS])
            return np.unique(hashed, return_counts=True)

        def work(texts):
            buckets, counts = zip(*map(count, texts))
            return {"buckets": [b.astype(np.int32) for b in buckets], "counts": [c.astype(np.int32) for c in counts]}
        return work
    return map_texts(docs, make, "buckets array<int>, counts array<int>", keep=("doc_id", "lang"))


def sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, by a hash of ``doc_id``."""
    labelled = docs.where("lang is not null")
    share = labelled.groupBy(F.col("lang").alias("_lang")).agg((per_language / F.count("*")).alias("_share"))
    chosen = labelled.select("doc_id", "lang").join(share, F.col("lang") == F.col("_lang")) \
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("_share") * 1_000_003)
    return labelled.join(chosen.select("doc_id"), "doc_id", "left_semi")


class Leader:
    """Follow-the-regularised-leader for a multinomial logistic regression."""

    def __init__(self, classes: int, alpha=0.5, beta=1.0, l1=0.05, l2=0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n, self.w = (np.zeros((1 << BITS, classes)) for _ in range(3))

    def learn(self, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, starts: np.ndarray, label: np.ndarray):
        """One step over a batch; ``rows`` numbers the text of each bucket."""
        p = softmax(sums(self.w[buckets] * values[:, None], starts))
        p[np.arange(len(label)), label] -= 1
        for k in range(p.shape[1]):
            g = np.bincount(buckets, p[rows, k] * values, minlength=1 << BITS)
            at = np.flatnonzero(g)
            g, n = g[at], self.n[at, k]
            self.z[at, k] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * self.w[at, k]
            self.n[at, k] = n = n + g * g
            z = self.z[at, k]
            self.w[at, k] = np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z)
                                     / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, per_language: int = 1000, epochs: int = 4, batch: int = 32) -> tuple[list[str], np.ndarray]:
    """``(languages, weights)`` learned from a sample bounded by ``per_language``.

    A fifth of the sample is held back to fit the temperature. Without labelled
    documents there is no language to learn."""
    rows = gram_counts(sample(docs, per_language)).drop("doc_id").toPandas()
    if rows.empty:
        return [], np.zeros((1 << BITS, 0))
    rows = rows[rows["counts"].map(len) > 0].sample(frac=1, random_state=5)
    languages = sorted(rows["lang"].unique())
    label = rows["lang"].map(languages.index).to_numpy()
    buckets, counts = ([*map(np.asarray, rows[name])] for name in ("buckets", "counts"))
    seen = np.bincount(np.concatenate(buckets), minlength=1 << BITS)
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    values = [SCALE * c / c.sum() * idf[b] for b, c in zip(buckets, counts)]

    def joined(part):
        lengths = [len(buckets[i]) for i in part]
        return (np.repeat(np.arange(len(part)), lengths), np.concatenate([buckets[i] for i in part]),
                np.concatenate([values[i] for i in part]), np.cumsum([0, *lengths]), label[part])

    leader, held = Leader(len(languages)), np.arange(len(rows)) % 5 == 4
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        order = np.random.default_rng(epoch).permutation(learn)
        for i in range(0, len(order), batch):
            leader.learn(*joined(order[i:i + batch]))
    temperature = 1.0
    if held.any():
        _, b, v, starts, true = joined(np.flatnonzero(held))
        logits = sums(leader.w[b] * v[:, None], starts)

        def loss(t):
            return -np.log(softmax(logits / t)[np.arange(len(true)), true] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return languages, (SCALE * leader.w * idf[:, None] / temperature).astype(np.float32)


def predict(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text; a null text and one
    without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        weights, k = shared.value, len(languages)

        def compute(words):
            """Per word: its part of each logit, its number of n-grams, its letters."""
            points, owner = letters_of(words)
            out = np.zeros((len(words), k + 2), np.float32)
            for order in ORDERS:
                at, hashed = patterns(points, order, BITS)
                out[:, :k] += per_word(owner[at], weights[hashed], len(words))
                out[:, k] += per_word(owner[at], np.ones(len(at)), len(words))
            out[:, k + 1] = [any(map(str.isalpha, w.decode("utf-8", "replace"))) for w in words]
            return out
        table = WordTable(compute)

        def work(texts):
            words, starts = all_words(texts)
            if not words or not k:
                return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
            at = table.look_up(words)
            total = sums(table.rows[at], starts)
            p = softmax(total[:, :k] / np.maximum(total[:, k:k + 1], 1))
            known, best = total[:, k + 1] > 0, p.argmax(axis=1)
            return {"lang_pred": [languages[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                    "score": np.where(known, p.max(axis=1), 0.0)}
        return work

    return map_texts(docs, make, "lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document under ``root``. A quarter of the documents,
    those whose id has a CRC-32 of remainder 2, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict(docs.select("doc_id", "text"), *train(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
