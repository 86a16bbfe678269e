"""Exact search for the vectors with the largest inner products, by length buckets.

Vectors are sorted by length and packed into buckets, longest first. The first
bucket gives every query a floor: its k-th best score there. An inner product is at
most the product of two lengths, so a query meets only buckets with vectors long
enough to reach its floor, and there only vectors whose cosine is at least

    floor / (length of the query * greatest length in the bucket)

A high threshold narrows each coordinate of a candidate's direction, which a query
checks on its own largest coordinates; a low one leaves the longest vectors of the
bucket, which are scored as a matrix product. Scores are always computed in full from
whole numbers, so pruning never changes a result.

Queries travel in blocks to the buckets they can use. The best k of each bucket meet
again per query; nothing else leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.session import work_dir

BUCKET_BYTES, BLOCK_BYTES = 4 << 20, 1 << 20  # packed vectors and packed queries
AT_ONCE = 1 << 20  # scores held by a task at a time
COORDINATES = 4  # coordinates checked before a score
STEEP = 0.8  # cosine threshold from which coordinates prune more than lengths do
MARGIN = 1e-9  # slack for rounding in bounds; scores have none
EXACT = float(1 << 53)


def whole_numbers(rows: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id, length, vector`` with ``floor(scale * x)`` for each component, as packed doubles.

    Left out are NULL ids and vectors, vectors with a NULL, NaN or infinite component,
    and those whose length times itself exceeds a long, since their scores might too.
    """
    def run(batches):
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                flat = np.floor(flat * scale)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                length = np.sqrt(np.bincount(owner, flat * flat, minlength=len(sizes)))
                good = (length < 2 ** 31.5) & np.asarray(column.is_valid()) & np.asarray(batch.column("vec_id").is_valid())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            keep = np.flatnonzero(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(keep)), pa.array(length[keep]),
                 pa.array([flat[ends[i]:ends[i + 1]].tobytes() for i in keep], pa.binary())],
                ["vec_id", "length", "vector"])
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") \
        .mapInArrow(run, "vec_id long, length double, vector binary")


def matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), np.float64).reshape(len(vectors), width // 8)


def groups_of(batches, size: int) -> Iterator[pa.Table]:
    """Consecutive rows whose vectors take up to ``size`` bytes, also across batches."""
    held, used = [], 0
    for batch in batches:
        bytes_of = np.asarray(pc.binary_length(batch.column("vector")), np.int64) + 64
        start = 0
        for i, n in enumerate(bytes_of):
            if used and used + n > size:
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, used, start = [], 0, i
            used += n
        held.append(batch.slice(start))
    if used:
        yield pa.Table.from_batches(held)


def without_repeats(rows: pa.Table) -> pa.Table:
    """Sorted rows, those equal to the one before left out."""
    ids, vectors = rows["vec_id"].to_numpy(), rows["vector"].to_pylist()
    return rows.take(pa.array([i for i in range(len(ids)) if not i or ids[i] != ids[i - 1] or vectors[i] != vectors[i - 1]]))


def buckets_of(vectors: DataFrame) -> DataFrame:
    """``longest, ids, vectors``: vectors packed from the longest on."""
    def run(batches):
        for rows in groups_of(batches, BUCKET_BYTES):
            rows = without_repeats(rows)
            packed = matrix(rows["vector"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows["length"][0].as_py()]), pa.array([len(rows)]),
                 pa.array([rows["vec_id"].to_numpy().tobytes()]), pa.array([packed.tobytes()])],
                ["longest", "n", "ids", "vectors"])
    order = [F.desc("length"), F.asc("vec_id"), F.asc("vector")]
    return vectors.repartitionByRange(*order[:2]).sortWithinPartitions(*order) \
        .mapInArrow(run, "longest double, n long, ids binary, vectors binary")


def unpack(n: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(n, -1)


def scores(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    width = min(queries.shape[1], others.shape[1])
    queries, others = queries[:, :width], others[:, :width]
    if np.sqrt((queries ** 2).sum(axis=1).max(initial=0) * (others ** 2).sum(axis=1).max(initial=0)) < EXACT:
        return (queries @ others.T).astype(np.int64)
    return queries.astype(np.int64) @ others.astype(np.int64).T


def best(found: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores in each row, ties to smaller ids."""
    if found.shape[1] > k and 8 * np.count_nonzero(allowed) > found.size:  # few are sorted as they are
        held = np.where(allowed, found, np.iinfo(np.int64).min)
        allowed = allowed & (held >= np.partition(held, held.shape[1] - k, axis=1)[:, [held.shape[1] - k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -found[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return row[top], column[top]


def near_in_direction(query: np.ndarray, directions: np.ndarray, cosine: float) -> np.ndarray:
    """Candidates whose cosine with a unit ``query`` may reach ``cosine``, judged by a few coordinates."""
    left = np.arange(len(directions))
    for at in np.argsort(-np.abs(query))[:COORDINATES]:
        reach = np.sqrt(max((1 - cosine ** 2) * (1 - query[at] ** 2), 0)) + MARGIN
        left = left[np.abs(directions[left, at] - query[at] * cosine) <= reach] if cosine < 1 else left
    return left


def search_bucket(q_ids, queries, floors, ids, vectors, k) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and scores of each query's best ``k`` in a bucket that reach its floor."""
    q_length, length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    most = q_length * length.max(initial=0)
    cosine = np.divide(floors, most, out=np.where(floors > 0, np.inf, -1.0), where=most > 0) - MARGIN
    steep = np.flatnonzero((cosine >= STEEP) & (cosine <= 1))
    if len(steep):
        directions = vectors / np.maximum(length, 1e-300)[:, None]
        for i in steep:
            width = min(queries.shape[1], vectors.shape[1])
            some = near_in_direction(queries[i, :width] / q_length[i], directions[:, :width], cosine[i])
            found = scores(queries[[i]], vectors[some])
            _, column = best(found, (found >= floors[i]) & (ids[some] != q_ids[i]), ids[some], k)
            yield np.repeat(q_ids[i], len(column)), ids[some][column], found[0, column]
    flat = np.flatnonzero(cosine < STEEP)
    step = max(1, AT_ONCE // max(len(ids), 1))
    for a in range(0, len(flat), step):
        part = flat[a:a + step]
        needed = np.where(floors[part] > 0, floors[part] / np.maximum(q_length[part], 1e-300) * (1 - MARGIN), 0).min()
        n = np.searchsorted(-length, -needed * (1 - MARGIN), side="right")  # longest first
        found = scores(queries[part], vectors[:n])
        allowed = (found >= floors[part][:, None]) & (ids[:n] != q_ids[part][:, None])
        row, column = best(found, allowed, ids[:n], k)
        yield q_ids[part][row], ids[column], found[row, column]


def with_floors(queries: DataFrame, longest: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    """Adds each query's ``floor``, its k-th best score among the ``longest`` vectors, and
    ``reach``, the length a vector needs to get there."""
    low = -2.0 ** 63

    def run(batches):
        for batch in batches:
            for rows in groups_of([batch], BLOCK_BYTES):
                x, q_ids = matrix(rows["vector"].to_pylist()), rows["vec_id"].to_numpy()
                floors = np.full(len(rows), low)
                ids, vectors = longest
                step = max(1, AT_ONCE // len(ids))
                for a in range(0, len(rows), step):
                    found = scores(x[a:a + step], vectors).astype(np.float64)
                    found[ids == q_ids[a:a + step, None]] = low
                    if len(ids) >= k:
                        floors[a:a + step] = np.partition(found, len(ids) - k, axis=1)[:, len(ids) - k]
                floors -= np.abs(floors) * 1e-15  # rounding must not lift a floor
                length = rows["length"].to_numpy()
                reach = np.where(floors > 0, floors / np.maximum(length, 1e-300) * (1 - MARGIN), 0)
                yield pa.RecordBatch.from_arrays(
                    [*[rows[c].combine_chunks() for c in ("vec_id", "vector")], pa.array(floors), pa.array(reach)],
                    ["vec_id", "vector", "floor", "reach"])
    return queries.mapInArrow(run, "vec_id long, vector binary, floor double, reach double")


def query_blocks(queries: DataFrame, longest: np.ndarray) -> DataFrame:
    """Queries packed by reach, with the number of buckets that each block has to visit."""
    def run(batches):
        for rows in groups_of(batches, BLOCK_BYTES):
            rows = without_repeats(rows)
            visits = int(np.searchsorted(-longest, -rows["reach"].to_numpy().min(), side="right"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([visits]), pa.array([len(rows)]), pa.array([rows["vec_id"].to_numpy().tobytes()]),
                 pa.array([matrix(rows["vector"].to_pylist()).tobytes()]), pa.array([rows["floor"].to_numpy().tobytes()])],
                ["visits", "q_n", "q_ids", "queries", "floors"])
    return queries.repartitionByRange("reach", "vec_id").sortWithinPartitions("reach", "vec_id", "vector") \
        .mapInArrow(run, "visits long, q_n long, q_ids binary, queries binary, floors binary")


def top_products(spark: SparkSession, rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows where ``is_query`` holds, the ``k``
    highest inner products with rows of other ids, ties to smaller ids.

    Fewer than ``k`` others give fewer ranks. Exact repeats of a row count once. Where
    vectors differ in length, missing components are 0. See :func:`whole_numbers` for
    the rows that take no part.
    """
    folder = work_dir(spark, "products")
    whole_numbers(rows).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    buckets_of(vectors).withColumn("bucket", F.monotonically_increasing_id()).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    order = buckets.select("bucket", "longest").orderBy(F.desc("longest"), "bucket").toPandas()  # a row per 4 MB of vectors
    if order.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    top = buckets.where(F.col("bucket") == int(order.bucket[0])).first()
    queries = with_floors(vectors.where(is_query), unpack(top.n, top.ids, top.vectors), k)
    visits = query_blocks(queries, order.longest.to_numpy()) \
        .withColumn("number", F.explode(F.when(F.col("visits") > 0, F.sequence(F.lit(0).cast("long"), F.col("visits") - 1))))
    numbers = spark.createDataFrame([*zip(range(len(order)), map(int, order.bucket))], "number long, bucket long")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                q_ids, x = unpack(row["q_n"], row["q_ids"], row["queries"])
                found = [*search_bucket(q_ids, x, np.frombuffer(row["floors"], np.float64),
                                        *unpack(row["n"], row["ids"], row["vectors"]), k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])

    # merged, never broadcast: a block goes to many buckets, which the estimated size does not show
    found = visits.repartition(len(order), "number").hint("merge").join(buckets.join(F.broadcast(numbers), "bucket"), "number") \
        .select("q_n", "q_ids", "queries", "floors", "n", "ids", "vectors") \
        .mapInArrow(run, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_products(spark, spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
