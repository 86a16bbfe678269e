"""Spelling variants: words one edit apart, each rare one tied to a common one.

Words of one length form a trie, and so do the same words read backwards. A node
is named by a hash of its letters and their places. The search keeps states of a
word, the place it has read to, the node reached there and the edits made:

- Up to its edit a word follows its own path, so states start at each place of its
  second half; edits in the first half are the second half of the backward trie.
- A replaced letter joins the edge table on node and next letter; the join gives
  every other letter that leads on. A dropped letter goes on in the trie of words
  that are one letter shorter.
- From then on the rest of the word has to be there unchanged. Each turn joins the
  states with the nodes 4, 8, 16, ... letters further on. States at a word's end are
  neighbours; their spelling is compared, so equal hashes of different words do no harm.

Every state is a row of a shuffle join, a node leads on by at most one edge a letter,
and nodes on the way of very many words are salted.
"""

from __future__ import annotations

from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.session import work_dir

SHORTEST = 7  # letters of the shortest word
LEAST = 2  # occurrences of the rarest word
RATIO = 10  # how much commoner a word's form is
LETTERS = r"[A-Za-zÀ-ÿ]"
FIRST = 2  # letters read by the join that replaces one
HOT_SHARE, SALTS = 1e-3, 32


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of at least ``SHORTEST`` letters in the whole texts, with
    A-Z in small letters. A NULL text has no words; a repeated row has its words again."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"{LETTERS}{{{SHORTEST},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` for words with at least ``SHORTEST`` letters and ``LEAST`` occurrences."""
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST)


def value(backward: bool, length: np.ndarray, place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """64 random-looking bits for a letter at a place of a trie; a node is their exclusive or."""
    x = (letter.astype(np.uint64) | length.astype(np.uint64) << np.uint64(21)) * np.uint64(0xD1342543DE82EF95)
    x ^= (place.astype(np.uint64) * np.uint64(2) + np.uint64(backward) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class Paths:
    """The paths of a batch of words through the tries of their direction, one entry per letter."""

    def __init__(self, words: list[str], backward: bool):
        self.backward, sizes = backward, np.fromiter(map(len, words), np.int64, len(words))
        joined = "".join(w[::-1] for w in words) if backward else "".join(words)
        self.letters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.word = np.repeat(np.arange(len(words)), sizes)
        self.length = sizes[self.word]
        self.start = (np.cumsum(sizes) - sizes)[self.word]
        self.place = np.arange(len(self.letters)) - self.start
        half = self.length - self.length // 2 if backward else self.length // 2
        self.late = self.place >= half  # places whose edits this direction finds
        self.own = value(backward, self.length, self.place, self.letters)
        self.sums = self.summed(self.own)

    @staticmethod
    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values)])

    def node(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node at ``depth`` on the path of the word that letter ``at`` belongs to."""
        return self.sums[self.start[at] + depth] ^ self.sums[self.start[at]]

    def gaps(self, at: np.ndarray) -> np.ndarray:
        """The node before letter ``at`` together with the letter after it."""
        follows = self.place[at] + 1 < self.length[at]
        after = np.where(follows, self.own[np.minimum(at + 1, len(self.own) - 1)], np.uint64(0))
        return self.node(at, self.place[at]) ^ after


def stops(place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depths at which a path edited at ``place`` is looked up, the last at ``length``:
    the row of each, the depth, and where each row's depths begin."""
    hops = np.maximum(np.floor(np.log2(np.maximum(length - place, 0) + 1)).astype(np.int64) - 2, 0)
    begins = np.concatenate([[0], np.cumsum(hops + 1)])
    row = np.repeat(np.arange(len(place)), hops + 1)
    hop = np.arange(begins[-1]) - begins[row]
    return row, np.where(hop < hops[row], place[row] + (8 << hop) - FIRST, length[row]), begins


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), signed(values))


def over_paths(words: DataFrame, rows, schema: str) -> DataFrame:
    """``rows(paths, ids)`` for batches of words in both directions."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("word").to_pylist()
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // 200_000, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(texts)]):
                if a < b:
                    for backward in (False, True):
                        yield pa.RecordBatch.from_arrays(rows(Paths(texts[a:b], backward), ids[a:b]), names)
    return words.select("id", "word").mapInArrow(run, schema)


def edges(paths: Paths, ids: np.ndarray) -> list[pa.Array]:
    at = np.flatnonzero(paths.late)
    return [signed(paths.gaps(at)), signed(paths.own[at])]


def replaced(paths: Paths, ids: np.ndarray) -> list[pa.Array]:
    at = np.flatnonzero(paths.late)
    row, depth, begins = stops(paths.place[at], paths.length[at])
    return [pa.array(ids[paths.word[at]]), signed(paths.gaps(at)), signed(paths.own[at]),
            lists(paths.node(at[row], depth), begins)]


def dropped(paths: Paths, ids: np.ndarray) -> list[pa.Array]:
    """Of equal letters in a row, only the last in reading order is dropped."""
    place, length, letters = paths.place, paths.length, paths.letters
    if paths.backward:
        same = np.concatenate([[False], letters[1:] == letters[:-1]]) & (place > 0)
    else:
        same = np.concatenate([letters[1:] == letters[:-1], [False]]) & (place + 1 < length)
    at = np.flatnonzero(paths.late & ~same & (length > SHORTEST))
    before = paths.summed(value(paths.backward, length - 1, place, letters))
    after = paths.summed(value(paths.backward, length - 1, place - 1, letters))
    row, depth, begins = stops(place[at], length[at] - 1)
    spot = at[row]
    begin = paths.start[spot]
    nodes = before[spot] ^ before[begin] ^ after[begin + depth + 1] ^ after[spot + 1]
    return [pa.array(ids[paths.word[at]]), lists(nodes, begins)]


def nodes(paths: Paths, ids: np.ndarray) -> list[pa.Array]:
    """Nodes that searches stop at; those at a word's end name the word."""
    last = paths.place + 1 == paths.length
    inner = np.concatenate([np.zeros(6, bool), paths.late[:-6]]) & (paths.place >= 6)
    at = np.flatnonzero(last | inner)
    depth = np.where(last[at], paths.length[at], paths.place[at])
    both = np.flatnonzero((last & inner)[at])  # a last letter ends a word and follows an inner node
    at, depth = np.concatenate([at, at[both]]), np.concatenate([depth, paths.place[at[both]]])
    return [signed(paths.node(at, depth)), pa.array(ids[paths.word[at]], mask=depth < paths.length[at])]


def replacements(spark: SparkSession, words: DataFrame, folder: str) -> DataFrame:
    """``id, ahead``: states that have replaced one letter by another that leads on."""
    over_paths(words, edges, "gap long, letter long").groupBy("gap", "letter").agg(F.count("*").alias("n")) \
        .groupBy("gap").agg(F.collect_list("letter").alias("letters"), F.sum("n").alias("n")) \
        .where(F.size("letters") > 1).write.parquet(f"{folder}/edges")
    table = spark.read.parquet(f"{folder}/edges")
    total = table.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(table.where(F.col("n") > total * HOT_SHARE).select("gap", F.lit(SALTS).alias("salts")))  # < 1 / share
    states = over_paths(words, replaced, "id long, gap long, own long, ahead array<long>").join(hot, "gap", "left") \
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1))).cast("int")).drop("salts")
    salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
    spread = table.join(hot, "gap", "left").select("gap", "letters", F.explode(salts).alias("salt"))
    return states.join(spread, ["gap", "salt"]).select("id", "own", "ahead", F.explode("letters").alias("letter")) \
        .where("letter != own").withColumn("turn", F.col("letter").bitwiseXOR(F.col("own"))) \
        .select("id", F.transform("ahead", lambda node: node.bitwiseXOR(F.col("turn"))).alias("ahead"))


def neighbours(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``id, near`` for states at a word's end, from ``id, word``: each pair of
    neighbours at least in one direction, with ``dropped`` for a longer ``id``."""
    folder = work_dir(spark, "spelling")
    over_paths(words, nodes, "node long, near long").distinct().write.parquet(f"{folder}/nodes")
    table, turn = spark.read.parquet(f"{folder}/nodes"), 0
    frontier = replacements(spark, words, folder).withColumn("dropped", F.lit(False)) \
        .unionByName(over_paths(words, dropped, "id long, ahead array<long>").withColumn("dropped", F.lit(True)))
    found = []
    while True:
        frontier.withColumn("node", F.col("ahead")[0]).join(table, "node") \
            .where((F.size("ahead") == 1) == F.col("near").isNotNull()) \
            .select("id", "near", "dropped", F.expr("slice(ahead, 2, size(ahead))").alias("ahead")) \
            .write.parquet(f"{folder}/{turn}")
        reached = spark.read.parquet(f"{folder}/{turn}")
        found.append(reached.where("near is not null").select("id", "near", "dropped"))
        frontier, turn = reached.where("near is null").drop("near"), turn + 1
        if frontier.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def group(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct words (``word, n``).

    ``n_near`` counts the words one edit away. The commonest of them (of equals, the
    first by code points) is the word's form if it is ``RATIO`` times as common, and
    ``root`` is where forms lead to. Without words the result is empty.
    """
    folder = work_dir(spark, "words")
    counts.select(F.monotonically_increasing_id().alias("id"), "word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = neighbours(spark, words)
    pairs = pairs.select("id", "near").unionByName(
        pairs.where("dropped").select(F.col("near").alias("id"), F.col("id").alias("near")))
    other = words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"), F.col("near").alias("form_id")))
    near = pairs.join(other, "near").join(words, "id").where(F.levenshtein("word", "near_word", 1) == 1) \
        .groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= RATIO * F.col("n")
    words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        *[F.when(is_form, c).alias(name) for name, c in
          (("form", F.col("best.form")), ("form_id", F.col("best.form_id")), ("form_n", form_n))]) \
        .write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    links = forms.where("form_id is not null").select("id", F.col("form_id").alias("to"), F.col("form").alias("root"))
    # every step is to a word RATIO times as common, and each turn doubles the steps taken
    for _ in range(ceil(log2(max(log10(most) / log10(RATIO), 1))) + 1):
        further = links.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("root").alias("next_root"))
        links = links.join(further, "to", "left") \
            .select("id", F.coalesce("next", "to").alias("to"), F.coalesce("next_root", "root").alias("root"))
    return forms.join(links.select("id", "root"), "id", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every word of all documents with its number of near words, its form and its root."""
    return group(spark, count_words(words_of(spark.read.parquet(f"{root}/documents.parquet"))))
