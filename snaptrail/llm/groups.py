"""Links between similar rows: candidate groups, pairwise checks, components.

Rows that share a bucket are compared by short sketches, and only those that
look alike are tied together; sharing a bucket with a common neighbour is not
enough. The groups that such ties form are then checked exactly. Neither a
bucket nor a group nor its pairs ever have to fit in one task: both are checked
in blocks, two blocks at a time, and a task returns rows per member, not per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.skew import skew_join
from snaptrail.session import work_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id, root`` for every row named in ``edges`` (``a``, ``b``): the smallest
    id that links lead to.

    Alternates between tying each id's larger neighbours and its smaller
    neighbours to the smallest one until nothing moves; every state is written
    to the shared work folder, so that the plan stays short and lost executors
    cost one turn.
    """
    folder, seen, turn = work_dir(spark, "components"), None, 0
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        now.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        # most ids of a large group hang on its smallest one, which has no smaller neighbour to look up
        lower = now.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        large = skew_join(now, lower, ["b"], "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)


def runs(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys``, also across batches."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        starts = np.flatnonzero((np.diff(columns, axis=0) != 0).any(axis=1)) + 1
        if held and not np.array_equal(last, columns[0]):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *starts], [*starts, batch.num_rows]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = columns[-1]
    if held:
        yield pa.Table.from_batches(held)


def linked_roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links leads to."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def block_pairs(members: DataFrame, key: str, block: int) -> DataFrame:
    """``members`` of every ``key`` that has two or more, once per pair of blocks
    (``i``, ``j``) that their own block (``own``) is part of."""
    blocks = members.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1") \
        .select("_key", F.ceil(F.col("_n") / block).alias("_blocks"))
    return members.join(blocks, F.col(key) == F.col("_key")) \
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("_blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))) \
        .select(*members.columns, "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def alike(members: DataFrame, differ: Callable[[np.ndarray, np.ndarray], np.ndarray], most: float, twin: float,
          block: int = 8192) -> DataFrame:
    """``a, b``: ties between rows of a ``bucket`` whose sketches look alike.

    ``members`` has ``bucket``, ``id`` and ``sketch``; ``differ`` gives the
    distance of the sketches in two arrays, row by row, and has to be a metric.
    Any two rows at most ``most`` apart end up connected. The first row of a
    bucket leads and is compared with all others. Rows within ``twin`` of it are
    tied to it and leave; what is close to them is farther from the leader by no
    more than they are, and is tied to it as well. Then the next row leads.
    """
    def run(batches):
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "id", "sketch")]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            if not len(rows[0]):
                continue
            cut = np.searchsorted(rows[0], rows[0][-1])  # the last part may go on
            rest = [x[cut:] for x in rows]
            yield from ties(*(x[:cut] for x in rows))
        if rest is not None:
            yield from ties(*rest)

    def ties(part, ids, sketch):
        sizes = np.fromiter(map(len, sketch), np.int64, len(sketch))
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            x, own, named = np.frombuffer(b"".join(sketch[of]), np.uint8).reshape(-1, size), part[of], ids[of]
            _, own = np.unique(own, return_inverse=True)
            row = root = np.arange(len(of))
            while len(row):
                _, first, count = np.unique(own[row], return_index=True, return_counts=True)
                leader = np.repeat(row[first], count)
                far = differ(x[row], x[leader])
                reach = np.maximum.reduceat(np.where(far <= twin, far, 0), first)
                tied = far <= most + np.repeat(reach, count)
                joined = np.arange(len(of))
                joined[root[row[tied]]] = root[leader[tied]]
                root = joined[root]
                left = (row != leader) & (far > twin)
                row = row[left][np.argsort(2 * own[row[left]] + tied[left], kind="stable")]  # rows not tied lead next
                if len(row):
                    _, first, count = np.unique(own[row], return_index=True, return_counts=True)
                    apart = np.maximum.reduceat(root[row], first) != np.minimum.reduceat(root[row], first)
                    row = row[np.repeat(apart, count)]
            _, first, at = np.unique(root, return_index=True, return_inverse=True)
            least = named[first[at]]
            tied = named != least
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(named[tied]), pa.array(least[tied])], ["a", "b"])

    return block_pairs(members, "bucket", block) \
        .select(F.xxhash64("bucket", "i", "j").alias("part"), "id", "sketch") \
        .repartition("part").sortWithinPartitions("part", "id").mapInArrow(run, "a long, b long")


def count_links(members: DataFrame, compare: Callable[[list[bytes]], np.ndarray], block: int) -> DataFrame:
    """``id, root, n`` from comparing all members of each group.

    ``members`` has ``id``, ``group``, ``copies`` (rows that the member stands
    for) and ``payload``; ``compare`` turns payloads into a symmetric matrix of
    links. Groups above ``block`` members are spread over blocks, and each pair
    of blocks is one piece of work. An id comes back once per block it met:
    ``n`` adds up to its links, ``root`` is the smallest id linked to it there.
    A member that is given more than once counts once.
    """
    def run(batches):
        out = []
        for rows in runs(batches, ("group", "i", "j")):
            if rows.num_rows < 2:
                continue
            _, order = np.unique(rows["id"].to_numpy(), return_index=True)  # repeated rows count once
            ids, own, copies = (rows[c].to_numpy()[order] for c in ("id", "own", "copies"))
            payloads = rows["payload"].to_pylist()
            linked = compare([payloads[k] for k in order])
            np.fill_diagonal(linked, False)
            if rows["i"][0].as_py() != rows["j"][0].as_py():
                linked &= own[:, None] != own[None, :]  # pairs within a block are compared elsewhere
            some = linked.any(axis=1)
            if some.any():
                out.append((ids[some], ids[linked_roots(linked)][some], (linked @ copies)[some]))
            if len(out) >= 1000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(parts):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                          ["id", "root", "n"])

    return block_pairs(members, "group", block).repartition("group", "i", "j").sortWithinPartitions("group", "i", "j") \
        .mapInArrow(run, "id long, root long, n long")


def with_components(spark: SparkSession, found: DataFrame) -> DataFrame:
    """``id, n_links, component`` from the rows of :func:`count_links`."""
    path = work_dir(spark, "links")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    total = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    roots = components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return total.join(roots.withColumnRenamed("root", "component"), "id")
