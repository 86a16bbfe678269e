"""The tree of conversation beginnings: which conversations share their first turns.

A conversation becomes a path of 16 bytes a turn (a hash of role and text, and the
length of the text); texts go no further. Paths are put in order and dealt to shards
by splitter paths, so the members of a node lie next to each other. Only nodes on a
splitter path can have members in several shards. They are the skeleton: every task
knows its tree, whose size depends on the number of splitters.

A shard walks its sorted paths once. It finishes all nodes off the skeleton and hands
in parts for the others, which are added up per node and then along the skeleton.
Splitters tell copies apart by id, so they divide a conversation that is found very
often as well.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.session import work_dir

TURN = 16  # bytes of a turn in a path
SAMPLE = 40  # paths looked at for each splitter
AT_ONCE = 50_000  # ids of a node, or rows, that a task holds before it passes them on
ROW = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
       "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
       "node": pa.int64(), "above": pa.int64(), "first": pa.int64(), "ids": pa.string()}
TREE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, " \
       "saved_tokens long, ends_sha256 string"


def paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path`` for every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns go by number, NULL first, ties by role and then by a hash of the text. A NULL
    role or text is empty; rows with a NULL ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    packed = F.concat(F.substring(content, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), packed.alias("packed"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns")) \
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("turns.packed", "")).alias("path"))


class Skeleton:
    """The tree of all splitter paths; a node's number is greater than its parent's."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters, self.child = splitters, {}
        self.parent, self.size, self.depth, self.children = [-1], [0], [0], [0]
        for path, _ in splitters:
            at = 0
            for start in range(0, len(path), TURN):
                turn = path[start:start + TURN]
                if (at, turn) not in self.child:
                    self.child[at, turn] = len(self.parent)
                    self.children[at] += 1
                    self.parent.append(at)
                    self.size.append(text_size(turn))
                    self.depth.append(self.depth[at] + 1)
                    self.children.append(0)
                at = self.child[at, turn]


def text_size(turn: bytes) -> int:
    return int.from_bytes(turn[12:], "big")


def skeleton_of(spark: SparkSession, rows: DataFrame) -> Skeleton:
    """Splitters at equal distances in a sample of ``SAMPLE`` paths per shuffle partition.
    The sample decides how even the shards are, never what the result is."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLE * shards).collect()
    ordered = sorted((bytes(r.path), r.conv_id) for r in sample)
    return Skeleton(sorted({ordered[i * len(ordered) // shards] for i in range(1, shards)}) if ordered else [])


class Open:
    """A node whose members are still being read; on the skeleton, its part in this shard."""

    def __init__(self, turn: bytes, number: int | None):
        self.size, self.number = text_size(turn), number
        self.least, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ids, self.hash, self.waiting = [], None, []

    def add(self, least: int, n: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n += n

    def hashed(self) -> str:
        self.hash_ids()
        return (self.hash or sha256()).hexdigest()

    def hash_ids(self) -> None:
        if self.ids:
            text = ",".join(map(str, self.ids)).encode()
            if self.hash:
                self.hash.update(b"," + text)
            else:
                self.hash = sha256(text)
            self.ids = []


def part(node: Open, whole: bool) -> dict:
    """What a shard knows of a skeleton node: ids that end there and, once it is read, its sums."""
    row = {"node": node.number, "first": node.ids[0] if node.ids else None,
           "ids": ",".join(map(str, node.ids)) if node.ids else None}
    node.ids = []
    if whole:
        row |= {"conv_id": node.least, "n_convs": node.n, "n_children": node.children, "n_leaves": node.leaves,
                "saved_tokens": node.saved}
    return row


def close(stack: list[Open], depth: int) -> Iterator[dict]:
    """Rows that are complete once the last node of ``stack``, at ``depth``, has no more members."""
    node = stack.pop()
    if node.number is not None:
        yield part(node, True)
        return
    above = stack[-1]
    node.saved += (node.n - 1) * node.size
    node.leaves = node.leaves or 1
    for row in node.waiting:
        row["parent_conv_id"] = node.least
        yield row
    row = {"conv_id": node.least, "depth": depth, "n_convs": node.n, "n_children": node.children,
           "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.hashed(), "above": above.number}
    above.add(node.least, node.n)
    above.children += 1
    above.leaves += node.leaves
    above.saved += node.saved
    if above.number is None:
        above.waiting.append(row)  # for the smallest id of the node above; its members all lie in this shard
    else:
        yield row


def walk(rows: Iterator[tuple[int, bytes, int]], skeleton: Skeleton) -> Iterator[dict]:
    """Finished nodes, and parts of skeleton nodes, from sorted ``(shard, path, conv_id)``."""
    stack, last, last_shard = [], b"", None
    for shard, path, conv_id in rows:
        if shard != last_shard:
            while stack:
                yield from close(stack, len(stack) - 1)
            stack, last, last_shard = [Open(bytes(TURN), 0)], b"", shard
        if path != last:
            same, most = 0, min(len(path), len(last))
            while same < most and path[same:same + TURN] == last[same:same + TURN]:
                same += TURN
            while len(stack) - 1 > same // TURN:
                yield from close(stack, len(stack) - 1)
            for start in range(same, len(path), TURN):
                turn, number = path[start:start + TURN], stack[-1].number
                stack.append(Open(turn, None if number is None else skeleton.child.get((number, turn))))
            last = path
        end = stack[-1]
        end.add(conv_id, 1)
        end.ids.append(conv_id)
        if len(end.ids) >= AT_ONCE:
            if end.number is None:
                end.hash_ids()
            else:
                yield part(end, False)
    while stack:
        yield from close(stack, len(stack) - 1)


def in_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + len(row.get("ids") or "") // 100
        if size >= AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, pa.schema(ROW))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(ROW))


def walked(rows: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The rows of :func:`walk` for all shards."""
    def deal(batches):
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(skeleton.splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def run(batches):
        columns = ("shard", "path", "conv_id")
        yield from in_batches(walk((row for b in batches for row in zip(*[b.column(c).to_pylist() for c in columns])), skeleton))

    schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, " \
             "saved_tokens long, ends_sha256 string, node long, above long, first long, ids string"
    return rows.select("conv_id", "path").mapInArrow(deal, "shard int, conv_id long, path binary") \
        .repartitionById(len(skeleton.splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id") \
        .mapInArrow(run, schema)


def digests(parts: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from pieces of each node's ids, read in order and not held."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                    node, digest = at, sha256(ids.encode())
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
    return parts.where("ids is not null").select("node", "first", "ids").repartition("node") \
        .sortWithinPartitions("node", "first").mapInArrow(run, "node long, ends_sha256 string")


def along(skeleton: Skeleton, sums: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
    """Skeleton nodes as rows of the tree, each with what its subtree adds to it."""
    least, n, children, leaves, saved = (list(c) for c in zip(*[sums[i] for i in range(len(skeleton.parent))]))
    for i in range(len(n) - 1, -1, -1):  # children before their parents
        saved[i] += (n[i] - 1) * skeleton.size[i]
        children[i] += skeleton.children[i]
        leaves[i] = leaves[i] or 1
        above = skeleton.parent[i]
        if above >= 0:
            n[above] += n[i]
            leaves[above] += leaves[i]
            saved[above] += saved[i]
            least[above] = min(x for x in (least[above], least[i]) if x is not None)
    nothing = sha256().hexdigest()
    return [(i, least[i], skeleton.depth[i], least[skeleton.parent[i]] if i else None, n[i], children[i], leaves[i],
             saved[i], ends.get(i, nothing)) for i in range(len(n))]


def tree(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``conv_id, path`` rows, the empty one included.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the beginning one turn
    shorter, ``n_convs`` the members, ``n_children`` and ``n_leaves`` the nodes one turn
    further on and the ends below. ``saved_tokens`` adds up, over the subtree, the bytes of
    last turns that sharing saves. ``ends_sha256`` is the digest of the ids of conversations
    that end here, in order. Without conversations there are no rows.
    """
    folder = work_dir(spark, "prefix-tree")
    conversations.write.parquet(f"{folder}/paths")
    rows = spark.read.parquet(f"{folder}/paths")
    skeleton = skeleton_of(spark, rows)
    walked(rows, skeleton).write.parquet(f"{folder}/walked")
    found = spark.read.parquet(f"{folder}/walked")
    parts = found.where("node is not null")
    totals = [F.min("conv_id"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]]
    sums = {r[0]: tuple(r[1:]) for r in parts.groupBy("node").agg(*totals).collect()}  # a row per skeleton node
    if not sums:
        return spark.createDataFrame([], TREE)
    ends = {r.node: r.ends_sha256 for r in digests(parts).collect()}
    shared = spark.createDataFrame(along(skeleton, sums, ends), f"above long, {TREE}")
    above = F.broadcast(shared.select("above", F.col("conv_id").alias("above_conv_id")))
    return found.where("node is null").join(above, "above", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")) \
        .select(*shared.columns[1:]).unionByName(shared.drop("above"))
