"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; two texts that agree in a whole band are
candidates. Band and row counts follow from the similarity asked for and the
recall wanted. Candidates whose whole signatures disagree too often are dropped,
so that texts which merely share boilerplate never form groups; the others are
checked on their full n-gram sets. Texts with equal sets are one class from the
start, so copies are never compared.
"""

from __future__ import annotations

import hashlib
from math import ceil, log, sqrt
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.groups import alike, components, count_links, with_components
from snaptrail.llm.texts import map_texts
from snaptrail.operators.skew import skew_join
from snaptrail.session import work_dir

FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 256
SPREAD = 4.0  # standard errors by which signatures may understate a similarity
TWIN = 1 / 16  # share of a signature in which near copies differ


def bands_for(similarity: float, recall: float, rows: int = 6) -> int:
    """How many bands of ``rows`` hashes find a pair of this similarity with
    probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity ** rows))


def ngrams(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a text of fewer words
    has one run, a text without words none."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    words += [b""] * (n - len(words))
    hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ hashed[k:k + len(mixed)]) * FACTOR
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def digest_of(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, digest, bands, sketch``: a digest of each text's n-gram set, one
    key per band, and the last byte of every hash in the signature; all are NULL
    for a text without words."""
    def make():
        rng = np.random.default_rng(29)
        factors = (rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) << 1 | 1)[:, None]
        shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None]
        place = np.arange(1, bands + 1, dtype=np.uint64)

        def keys(grams):
            short = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.min([(short[i:i + 4096] * factors + shifts).min(axis=1)
                            for i in range(0, len(short), 4096)], axis=0).reshape(bands, rows)
            mixed = place.copy()
            for k in range(rows):
                mixed = (mixed ^ least[:, k]) * FACTOR
                mixed ^= mixed >> np.uint64(29)
            return mixed.view(np.int64), least.astype(np.uint8).tobytes()

        def work(texts):
            sets = [ngrams(t, n) for t in texts]
            signed = [keys(s) if len(s) else (None, None) for s in sets]
            return {"digest": [*map(digest_of, sets)], "bands": [b for b, _ in signed], "sketch": [s for _, s in signed]}
        return work
    return map_texts(docs, make, "digest binary, bands array<long>, sketch binary")


def unequal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The share of bytes in which the rows of two arrays differ."""
    return (x != y).mean(axis=1)


def shared_sets(similarity: float):
    """A comparison of n-gram sets: which pairs reach the Jaccard similarity."""
    def compare(payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        sizes = np.array([*map(len, sets)])
        grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = times[column] > 1  # the others are in one set only
        place = np.cumsum(times > 1) - 1
        row, column = row[common], place[column[common]]
        both, wide = np.zeros((len(sets), len(sets)), np.float32), 8192
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int((times > 1).sum()), wide):
            a, b = np.searchsorted(column, [start, start + wide])
            held = np.zeros((len(sets), wide if b < len(column) else int(column[b - 1]) - start + 1), np.float32)
            held[row[a:b], column[a:b] - start] = 1
            both += held @ held.T
        return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3
    return compare


def join(spark: SparkSession, docs: DataFrame, n: int = 5, similarity: float = 0.8,
         recall: float = 0.999, rows: int = 6) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` counts the other documents at or above ``similarity``, copies
    included; ``class_id`` is the smallest ``doc_id`` that such links lead to.
    Documents without words (null, empty) link with nothing. A row that is given
    twice is a copy of itself, and texts under the same ``doc_id`` are told apart.
    """
    path, bands = work_dir(spark, "signatures"), bands_for(similarity, recall, rows)
    signatures(docs, n, bands, rows).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")) \
        .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    first = classes.select("id", F.col("first").alias("doc_id"), "digest")
    keyed = signed.join(first, ["doc_id", "digest"]).select("id", "sketch", F.explode("bands").alias("bucket"))
    most = 1 - similarity + SPREAD * sqrt(similarity * (1 - similarity) / (bands * rows))
    groups = components(spark, alike(keyed, unequal, most, TWIN))

    members = groups.withColumnRenamed("root", "group").join(classes, "id") \
        .select("id", "group", "copies", F.col("first").alias("doc_id"), F.col("digest").alias("wanted"))

    def make():
        def work(texts):
            sets = [ngrams(t, n) for t in texts]
            return {"payload": [s.tobytes() for s in sets], "digest": [*map(digest_of, sets)]}
        return work
    sets = map_texts(docs.select("doc_id", "text").join(members, "doc_id"), make, "payload binary, digest binary",
                     keep=("id", "group", "copies", "wanted")).where("digest = wanted").drop("digest", "wanted")
    links = with_components(spark, count_links(sets, shared_sets(similarity), BLOCK))

    linked = classes.join(links, "id", "left")
    roots = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("root"))
    by_class = linked.join(roots, "component", "left").select(
        "digest", F.coalesce("root", "first").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return skew_join(signed.select("doc_id", "digest"), by_class, ["digest"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents under ``root``."""
    return join(spark, spark.read.parquet(f"{root}/documents.parquet"))
