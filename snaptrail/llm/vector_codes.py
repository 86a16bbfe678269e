"""Near-duplicate vectors through binary codes of randomly rotated vectors.

A code keeps the signs of a rotated unit vector, and beside it the correction
factor: the inner product of the vector with its own code. Dividing by the
factor makes the inner product of a code with any other vector an unbiased
estimate of the true one, with an error bound that depends on the factor alone.

Tables of random hyperplanes propose vectors that share all signs of a table;
bits and tables follow from the number of vectors and the recall wanted. Within
such a bucket, rotated vectors rounded to a byte per entry tell neighbours from
strangers, so that only neighbours form groups. Groups are checked in blocks:
pairs whose upper bound by codes and factors is below the threshold are dropped,
all others are recomputed exactly in double precision.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.groups import alike, components, count_links, with_components
from snaptrail.session import work_dir

BOUND = 4.0  # standard errors of the confidence bound
TWIN = 0.1  # angle within which vectors have the same neighbours in a bucket
ROUNDED = 0.02  # what rounding to bytes may add to an angle
BLOCK = 1024


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, the signs of their entries, and the correction factors."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return turned, turned > 0, np.abs(turned).sum(axis=1) / sqrt(vectors.shape[1])


def plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table, so that a stranger shares few buckets, and tables, so that
    a pair at ``cosine`` shares one with probability ``recall``."""
    bits = min(60, max(8, ceil(log2(max(rows, 2)))))
    return bits, ceil(log(1 - recall) / log(1 - (1 - acos(cosine) / pi) ** bits))


def coded(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``id, sketch, buckets`` for ``id, space, embedding``: the rotated vector
    rounded to a byte per entry, and one bucket per table."""
    def run(batches):
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy().astype(np.float64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = flat[ends[rows][:, None] + np.arange(size)]
                turned, _, _ = encode(x)
                turned /= np.abs(turned).max(axis=1, keepdims=True)
                planes = np.random.default_rng(7 * size).normal(size=(size, tables * bits))
                sides = (turned @ planes > 0).reshape(len(rows), tables, bits)
                number = (sides * (1 << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
                mixed = (number * np.uint64(0x9E3779B97F4A7C15) ^ spaces[rows].view(np.uint64)[:, None]
                         ^ np.arange(tables, dtype=np.uint64) << np.uint64(50)) * np.uint64(0xD1342543DE82EF95)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array([*map(bytes, np.rint(turned * 127).astype(np.int8))]),
                     pa.array([*mixed.view(np.int64)], pa.list_(pa.int64()))], ["id", "sketch", "buckets"])
    return vectors.mapInArrow(run, "id long, sketch binary, buckets array<long>")


def angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The angles between the rows of two arrays of rounded vectors."""
    x, y = (v.view(np.int8).astype(np.float32) for v in (x, y))
    lengths = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return np.arccos(np.clip(np.einsum("ij,ij->i", x, y) / lengths, -1, 1))


def close_pairs(cosine: float):
    """A comparison of vectors: which pairs reach ``cosine`` exactly."""
    def compare(payloads: list[bytes]) -> np.ndarray:
        x = np.frombuffer(b"".join(payloads), np.float64).reshape(len(payloads), -1)
        linked = np.zeros((len(x), len(x)), bool)
        turned, signs, factor = encode(x)
        dims = x.shape[1]
        estimate = (np.where(signs, 1, -1) / sqrt(dims)) @ turned.T / factor[:, None]
        error = BOUND * np.sqrt((1 - np.minimum(factor, 1) ** 2) / factor ** 2 / max(dims - 1, 1))
        a, b = np.nonzero(np.triu(estimate + error[:, None] >= cosine, 1))
        length = np.linalg.norm(x, axis=1)
        for i in range(0, len(a), 50_000):
            p, q = a[i:i + 50_000], b[i:i + 50_000]
            linked[p, q] = np.einsum("ij,ij->i", x[p], x[q]) / (length[p] * length[q]) >= cosine
        return linked | linked.T
    return compare


def link(spark: SparkSession, vectors: DataFrame, cosine: float = 0.93, recall: float = 0.999) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors link at ``cosine`` or above if their labels are equal and not NULL
    and they have as many entries; NULL, empty and zero vectors and those with
    NULL, NaN or infinite entries link with nothing. Equal vectors are one
    member with several copies.
    """
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    valid = F.col("label").isNotNull() & (size > 0) & (size < float("inf")) & ~F.isnan(size)
    given = vectors.select("vec_id", F.when(valid, F.col("label")).alias("label"), "embedding")
    usable = given.where("label is not null").select(
        "vec_id", F.xxhash64("label", F.size("embedding")).alias("space"), "embedding")
    path = work_dir(spark, "vectors")
    usable.groupBy("space", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")) \
        .write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    most = distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    coded(distinct, *plan(most, cosine, recall)).write.parquet(f"{path}/codes")
    buckets = spark.read.parquet(f"{path}/codes").select("id", "sketch", F.explode("buckets").alias("bucket"))
    groups = components(spark, alike(buckets, angles, acos(cosine) + ROUNDED, TWIN))

    def packed(batches):
        for batch in batches:
            bytes_of = [np.array(v, np.float64).tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(bytes_of, pa.binary())],
                                             ["id", "group", "copies", "payload"])
    members = distinct.join(groups, "id").select("id", F.col("root").alias("group"), "copies", "embedding") \
        .mapInArrow(packed, "id long, group long, copies long, payload binary")
    links = with_components(spark, count_links(members, close_pairs(cosine), BLOCK))

    by_vector = distinct.join(links, "id", "left").select(
        F.col("space").alias("_space"), F.col("embedding").alias("_embedding"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = usable.join(by_vector, (F.col("space") == F.col("_space")) & (F.col("embedding") == F.col("_embedding")))
    alone = given.where("label is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    return found.select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all vectors under ``root``."""
    return link(spark, spark.read.parquet(f"{root}/embeddings.parquet"))
