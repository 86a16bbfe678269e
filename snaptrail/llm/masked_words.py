"""Document scores from a small masked-word network.

Each word is predicted from the two words on either side of it; the summed log
probabilities are the pseudo-likelihood of a text. Words are hashed to a fixed
number of buckets, so the network has the same size for any corpus, and the
output is a softmax over classes of buckets times one within the class. A word's
probability is that of its bucket times its own share of the bucket's words.

The shares rest on a count of every word in all texts, which grows with the
vocabulary and stays in Spark. Texts are numbered in blocks of a few megabytes:
each block lists its distinct words once, and gets back their counts in the corpus.

Training makes every word of every text a target once: in each of ``ROUNDS``
rounds every task trains its own copy of the network on its share of the words,
with all words as context, and Spark averages the copies by the words they saw.
"""

from __future__ import annotations

from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from snaptrail.llm.texts import all_words, map_texts, slices, sums
from snaptrail.session import work_dir

CLASSES, IN_CLASS, WIDTH, AROUND, ROUNDS = 32, 32, 16, (-2, -1, 1, 2), 2
BUCKETS = CLASSES * IN_CLASS
EDGE = BUCKETS  # stands before the first word and after the last
SHAPES = {"context": (len(AROUND), BUCKETS + 1, WIDTH), "bias": (WIDTH,), "classes": (WIDTH, CLASSES),
          "class_bias": (CLASSES,), "within": (CLASSES, WIDTH, IN_CLASS), "within_bias": (CLASSES, IN_CLASS)}


class Network:
    """The network over one flat array of weights."""

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @classmethod
    def fresh(cls) -> Network:
        size = sum(int(np.prod(shape)) for shape in SHAPES.values())
        return cls(np.random.default_rng(11).normal(0, 0.1, size).astype(np.float32))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(at.take(words, axis=0) for at, words in zip(self.context, around)) + self.bias)

    def outputs(self, h: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values before the softmax, a column for each row of ``h``: those of all classes,
        and those of the buckets in its target's class. ``group`` holds these classes, sorted.
        Only products are taken class by class, as short calls cost more than the sums in them."""
        within = np.empty((IN_CLASS, len(h)), h.dtype)
        for k, a, b in stretches(group):
            np.matmul(self.within[k].T, h[a:b].T, out=within[:, a:b])
            within[:, a:b] += self.within_bias[k][:, None]
        return self.classes.T @ h.T + self.class_bias[:, None], within

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each target, given the buckets ``around[i]`` at offset ``AROUND[i]``."""
        order, group, item = by_class(target)
        out, column = 0, np.arange(len(target))
        for x, found in zip(self.outputs(self.hidden(around[:, order]), group), (group, item)):
            x -= x.max(axis=0)
            out = out + x[found, column] - np.log(np.exp(x).sum(axis=0))
        back = np.empty_like(out)
        back[order] = out
        return back

    def step(self, around: np.ndarray, target: np.ndarray, seen: Network, rate: float) -> None:
        """One Adagrad step; ``seen`` holds the sums of squared slopes so far."""
        order, group, item = by_class(target)
        around, n, column = around[:, order], len(target), np.arange(len(target))
        h, flat = self.hidden(around), np.zeros_like(self.flat)
        slope, (d, e) = Network(flat), self.outputs(h, group)
        for x, found in ((d, group), (e, item)):
            x -= x.max(axis=0)
            np.exp(x, out=x)
            x /= x.sum(axis=0)
            x[found, column] -= 1
        dh = d.T @ self.classes.T
        slope.classes[:], slope.class_bias[:] = h.T @ d.T, d.sum(axis=1)
        for k, a, b in stretches(group):
            dh[a:b] += e[:, a:b].T @ self.within[k].T
            slope.within[k] = h[a:b].T @ e[:, a:b].T
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        slope.within_bias[group[starts]] = np.add.reduceat(e, starts, axis=1).T
        dh *= 1 - h * h
        slope.bias[:] = dh.sum(axis=0)
        for i, words in enumerate(around):
            cells = words[:, None] * WIDTH + np.arange(WIDTH)
            slope.context[i] = np.bincount(cells.ravel(), dh.ravel(), slope.context[i].size).reshape(-1, WIDTH)
        flat /= n
        seen.flat += flat * flat
        self.flat -= rate * flat / np.sqrt(seen.flat + 1e-10)


def by_class(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts targets by class, and their classes and places in these, so sorted."""
    group, item = np.divmod(target, IN_CLASS)
    order = np.argsort(group.astype(np.uint8), kind="stable")  # small integers sort in one pass
    return order, group[order], item[order]


def stretches(group: np.ndarray):
    """``value, start, end`` of each run in a sorted array."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return zip(group[starts], starts, [*starts[1:], len(group)])


def number_words():
    """Turns a block of texts into the buckets of their words (``text``) and their
    places (``places``) in the block's distinct words, which its first row lists."""
    task, blocks = TaskContext.get().partitionId(), count()

    def work(texts):
        words, starts = all_words(texts)
        coded = pa.array(words, pa.binary()).dictionary_encode()
        places, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        bucket = (np.fromiter(map(crc32, distinct), np.uint32, len(distinct)) % BUCKETS).astype(np.uint16)
        buckets, ends, rest = bucket[places], [*zip(starts, starts[1:])], [None] * (len(texts) - 1)
        return {"text": [buckets[a:b].tobytes() for a, b in ends], "places": [places[a:b].tobytes() for a, b in ends],
                "block": [task << 32 | next(blocks)] * len(texts), "words": [distinct, *rest],
                "times": [np.bincount(places, minlength=len(distinct)), *rest]}
    return work


def count_words(numbered: DataFrame) -> DataFrame:
    """``block, place, bucket, times, n, first``: each distinct word of each block, how often
    it stands there and in all texts, and whether this is the first block that has it."""
    listed = numbered.where("words is not null").select(
        "block", F.posexplode(F.arrays_zip("words", "times")).alias("place", "w"))
    same = Window.partitionBy("word")
    return listed.select("block", "place", F.col("w.words").alias("word"), F.col("w.times").alias("times")).select(
        "block", "place", (F.crc32("word") % BUCKETS).cast("int").alias("bucket"), "times", F.sum("times").over(same).alias("n"),
        (F.min("block").over(same) == F.col("block")).cast("long").alias("first"))


def bucket_sizes(counts: DataFrame) -> np.ndarray:
    """Words and distinct words of each bucket, added up: what shares are taken of."""
    found = counts.groupBy("bucket").agg((F.sum("times") + F.sum("first")).alias("size")).toPandas()
    sizes = np.ones(BUCKETS)
    sizes[found["bucket"].to_numpy(int)] = found["size"]
    return sizes


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All buckets of texts with two edges before and after each, the positions
    of real words among them, and where each text's words start."""
    edge = np.full(2, EDGE, np.uint16).tobytes()
    joined = np.frombuffer(edge + edge.join(texts) + edge, np.uint16).astype(np.int64)
    return joined, np.flatnonzero(joined != EDGE), np.cumsum([0, *(len(t) // 2 for t in texts)])


def targets(at: np.ndarray, starts: np.ndarray, turn: int) -> np.ndarray:
    """The positions learned in round ``turn``: every ``ROUNDS``-th word of each text,
    so that all rounds together learn each word once."""
    place = np.arange(len(at)) - np.repeat(starts[:-1], np.diff(starts))
    return at[place % ROUNDS == turn]


def train_round(numbered: DataFrame, flat: np.ndarray, turn: int, rate: float, batch: int = 4096) -> np.ndarray:
    """The average of the networks that the tasks trained from ``flat``."""
    shared = numbered.sparkSession.sparkContext.broadcast(flat)

    def run(batches):
        network, seen, n = Network(shared.value.copy()), Network(np.zeros_like(shared.value)), 0
        for part in (p for b in batches for p in slices(b)):
            joined, at, starts = windows([t or b"" for t in part.column("text").to_pylist()])
            at = np.random.default_rng(turn).permutation(targets(at, starts, turn))
            for i in range(0, len(at), batch):
                chosen = at[i:i + batch]
                network.step(np.stack([joined[chosen + k] for k in AROUND]), joined[chosen], seen, rate)
            n += len(at)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([network.flat], pa.list_(pa.float32()))],
                                             ["n", "weights"])

    copies = numbered.select("text").mapInArrow(run, "n long, weights array<float>")
    mean = copies.select("n", F.posexplode("weights").alias("at", "w")).groupBy("at").agg(
        (F.sum(F.col("n") * F.col("w")) / F.sum("n")).cast("float").alias("w")).toPandas()
    if mean.empty:
        return flat
    return mean.sort_values("at")["w"].to_numpy(np.float32)


def score(spark: SparkSession, docs: DataFrame, rate: float = 0.1) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every whole text
    under a network trained on all of them. Texts without words (null, empty)
    have log-likelihood 0 and no mean."""
    path = work_dir(spark, "masked-words")
    map_texts(docs, number_words, "text binary, places binary, block long, words array<binary>, "
                                  "times array<long>").write.parquet(f"{path}/texts", compression="zstd")
    numbered = spark.read.parquet(f"{path}/texts")
    count_words(numbered).write.parquet(f"{path}/words", compression="zstd")
    counts, flat = spark.read.parquet(f"{path}/words"), Network.fresh().flat
    for turn in range(ROUNDS):
        flat = train_round(numbered, flat, turn, rate / (turn + 1))
    shared = spark.sparkContext.broadcast((flat, bucket_sizes(counts)))
    out = StructType([numbered.schema["doc_id"], *_parse_datatype_string(
        "n_words long, log_likelihood double, mean_log_likelihood double").fields])
    arrow = to_arrow_schema(out)

    def work(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Scores one block, given the counts of its distinct words."""
        (flat, sizes), times, bucket = shared.value, np.zeros(len(words)), np.zeros(len(words), np.uint16)
        network = Network(flat)
        times[words["place"].to_numpy()] = words["n"].to_numpy()
        bucket[words["place"].to_numpy()] = words["bucket"].to_numpy()
        packed = texts["places"].to_pylist()
        joined, at, starts = windows([bucket[np.frombuffer(p, np.int32)].tobytes() for p in packed])
        places = np.frombuffer(b"".join(packed), np.int32)
        log_p = np.log((times[places] + 1) / sizes[joined[at]])
        for i in range(0, len(at), 16_384):
            part = at[i:i + 16_384]
            log_p[i:i + 16_384] += network.log_probability(np.stack([joined[part + k] for k in AROUND]), joined[part])
        total, n = sums(log_p, starts), np.diff(starts)
        mean = [float(t / k) if k else None for t, k in zip(total, n)]
        return pa.Table.from_arrays([texts["doc_id"].cast(arrow[0].type), pa.array(n), pa.array(total),
                                     pa.array(mean, pa.float64())], schema=arrow)

    return numbered.select("block", "doc_id", "places").groupBy("block").cogroup(
        counts.select("block", "place", "bucket", "n").groupBy("block")).applyInArrow(work, out)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document under ``root``."""
    return score(spark, spark.read.parquet(f"{root}/documents.parquet"))
