"""SentencePiece encoding and decoding of whole texts in numpy.

A text is cut into words before each blank, and words between characters that no
piece holds side by side; no piece spans such a cut. Each distinct word is encoded
once per task, and parts of equal length advance together, character by character: for every end position a forward pass looks
up all substrings that end there by hash among the sorted piece keys and keeps
the one that can follow the best path to its start, with a back pointer.

The vocabulary is a byte-pair one, whose encoding is not the path with the
greatest sum of scores. It is the one path in which every two neighbouring
pieces would stay apart if their joint text were merged on its own, so the pass
maximises over exactly that. Characters without a piece become their bytes.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from snaptrail.llm.texts import WordTable, map_texts

BLANK = "▁"
WORDS = re.compile(rb" *[^ \n]+|\n| +")
AT_ONCE = 400_000  # characters of equally long parts that advance together
NO_PIECE = -1
FACTOR = np.uint64(0xD1342543DE82EF95)


class SortedKeys:
    """Values under sorted 64-bit hashes. The first bits of a hash say where its
    few neighbours start, so that a look-up needs no search."""

    BITS = 18

    def __init__(self, values: dict[int, float], missing: float):
        self.keys = np.array(sorted(values), np.uint64)
        self.values = np.array([values[k] for k in self.keys.tolist()])
        self.missing, self.shift = missing, np.uint64(64 - self.BITS)
        first = (self.keys >> self.shift).astype(np.int64)
        self.sizes = np.bincount(first, minlength=1 << self.BITS).astype(np.int8)
        self.starts = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes).astype(np.int32)

    def find(self, key: np.ndarray) -> np.ndarray:
        out = np.full(len(key), self.missing, self.values.dtype)
        slot = (key >> self.shift).astype(np.int64)
        size = self.sizes[slot]
        row = np.flatnonzero(size)
        at, size, key = self.starts[slot[row]], size[row], key[row]
        while len(row):
            hit = self.keys[at] == key
            out[row[hit]] = self.values[at[hit]]
            on = ~hit & (size > 1)
            row, at, size, key = row[on], at[on] + 1, size[on] - 1, key[on]
        return out


class Pieces:
    """A vocabulary: its pieces, their merge order, and the lookup arrays."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = len(model)
        self.bytes_at = {}
        self.ids: dict[str, int] = {}
        self.texts = [b""] * size
        self.cost = np.full(size + 1, np.inf)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_at[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.texts[i] = piece.replace(BLANK, " ").encode()
                self.cost[i] = -model.get_score(i)
        self.prepare()

    def prepare(self) -> None:
        """Arrays for the forward pass: how each piece was put together, when
        that happens, which pieces join, and all pieces by hash."""
        self.left, self.right = np.zeros((2, len(self.cost)), np.int64)
        self.made = np.full(len(self.cost), -np.inf)  # single characters are there from the start
        joins, hashes = {}, {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    joins[a << 32 | b] = self.cost[i]
            if len(piece) > 1:
                parts, last = self.merge(piece)
                if len(parts) > 1:
                    continue  # merging never leads to this piece
                self.left[i], self.right[i] = last
                self.made[i] = max(self.cost[i], self.made[last[0]], self.made[last[1]])
            hashes[int(self.hashes(np.array([[*map(ord, piece)]], np.uint64))[0, -1]) ^ len(piece)] = i
        self.joins = SortedKeys({(k * int(FACTOR)) % 2 ** 64: v for k, v in joins.items()}, np.inf)
        self.pieces = SortedKeys(hashes, NO_PIECE)
        self.longest = max(map(len, self.ids))
        self.powers = np.cumprod(np.array([1] + self.longest * [int(FACTOR)], np.uint64))
        self.pairs = np.array(sorted({ord(a) << 21 | ord(b) for piece in self.ids for a, b in zip(piece, piece[1:])}))

    def merge(self, word: str) -> tuple[list[int], tuple[int, int]]:
        """Ids of a word by merging neighbours in order of cost, leftmost first,
        and the two pieces of the last merge; characters without a piece are
        ``NO_PIECE``."""
        text = list(word)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue, last = [], (0, 0)

        def offer(i):
            if i >= 0 and after[i] < len(text):
                joined = text[i] + text[after[i]]
                if joined in self.ids:
                    heapq.heappush(queue, (self.cost[self.ids[joined]], i, joined))
        for i in range(len(text)):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if text[i] is None or j >= len(text) or text[i] + text[j] != joined:
                continue
            last = self.ids[text[i]], self.ids[text[j]]
            text[i], text[j], after[i] = joined, None, after[j]
            if after[i] < len(text):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ids.get(t, NO_PIECE) for t in text if t is not None], last

    @staticmethod
    def hashes(points: np.ndarray) -> np.ndarray:
        """Rolling hash of each row's first 0, 1, 2... characters."""
        out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
        mixed = (points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        for i in range(points.shape[1]):
            out[:, i + 1] = out[:, i] * FACTOR + mixed[:, i]
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of each ``a`` and ``b`` gives just these two.

        Both are taken apart step by step, the later merge first. They do not
        stay apart if at some moment the pieces on either side of the border
        join at a lower cost than the merges that used them up."""
        ok, row = np.ones(len(a), bool), np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[row], b[row]
        used_a, used_b = np.full((2, len(row)), np.inf)
        while len(row):
            cost = self.joins.find((a << 32 | b).astype(np.uint64) * FACTOR)
            clash = (cost < used_a) & (cost <= used_b) & (cost < np.inf)
            ok[row[clash]] = False
            made_a, made_b = self.made[a], self.made[b]
            second = made_b >= made_a
            used_a, used_b = np.where(second, used_a, made_a), np.where(second, made_b, used_b)
            a, b = np.where(second, a, self.right[a]), np.where(second, self.left[b], b)
            on = ~clash & (np.maximum(made_a, made_b) > -np.inf)
            row, a, b, used_a, used_b = row[on], a[on], b[on], used_a[on], used_b[on]
        return ok

    def forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of equal length: the last piece of the encoding of each
        prefix, and its length as back pointer."""
        n, length = points.shape
        hashes = self.hashes(points)
        last, back = np.full((n, length + 1), NO_PIECE), np.ones((n, length + 1), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)
            keys = (hashes[:, end, None] - hashes[:, end - sizes] * self.powers[sizes]) ^ sizes.astype(np.uint64)
            found = self.pieces.find(keys.ravel()).reshape(keys.shape)
            row, which = np.nonzero(found >= 0)
            piece, size = found[row, which], sizes[which]
            fits = (size == end) | self.stay_apart(last[row, end - size], piece)  # one for each row at most
            last[row[fits], end], back[row[fits], end] = piece[fits], size[fits]
        return last, back

    def parts(self, points: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where parts start that no piece spans, for words that start at ``words``."""
        pair = points[:-1].astype(np.int64) << 21 | points[1:]
        near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        cut = np.concatenate([[True], self.pairs[near] != pair])
        cut[words] = True
        return np.flatnonzero(cut)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The piece ids of each word; no word is empty."""
        texts = [w.decode("utf-8", "replace").replace(" ", BLANK) for w in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        begins = np.cumsum([0, *map(len, texts)])
        starts = self.parts(points, begins[:-1])
        sizes = np.diff(starts, append=len(points))
        ids = np.full(len(points), -2, np.int32)  # a piece stands where its part begins, counted in pieces
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            length = sizes[rows[0]]
            for k in range(0, len(rows), max(1, AT_ONCE // length)):
                at = starts[rows[k:k + max(1, AT_ONCE // length)]]
                path = self.paths(points[at[:, None] + np.arange(length)].astype(np.uint64))
                ids[at[:, None] + np.arange(path.shape[1])] = path
        used = ids != -2
        ends = np.concatenate([[0], np.cumsum(used)])[begins[1:-1]]
        out = np.split(ids[used], ends)
        unknown = np.unique(np.searchsorted(begins, np.flatnonzero(ids == NO_PIECE), side="right") - 1)
        for i in unknown:
            out[i] = self.with_bytes(texts[i], out[i].tolist())
        return out

    def paths(self, points: np.ndarray) -> np.ndarray:
        """Piece ids of parts of equal length, filled up with -2."""
        last, back = self.forward(points)
        path, every, at = [], np.arange(len(points)), np.full(len(points), points.shape[1])
        while at.any():
            path.append(np.where(at > 0, last[every, at], -2))
            at = np.maximum(at - back[every, at], 0)
        return np.stack(path[::-1], axis=1).astype(np.int32)

    def with_bytes(self, text: str, ids: list[int]) -> np.ndarray:
        """``ids`` with each ``NO_PIECE`` replaced by the bytes of its character."""
        out, at = [], 0
        for i in ids:
            if i == NO_PIECE:
                out += [self.bytes_at[b] for b in text[at].encode("utf-8", "replace")]
                at += 1
            else:
                out.append(i)
                at += len(self.texts[i].decode())
        return np.array(out, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of piece ids, without the blank put before it."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).removeprefix(b" ")


def encoder(pieces: Pieces):
    """A function from texts to their piece ids. The ids of all known words lie
    in one array, in which the word table keeps each word's stretch."""
    pool = np.empty(0, np.int32)

    def stretches(words: list[bytes]) -> np.ndarray:
        nonlocal pool
        if table.rows is None:
            pool = np.empty(0, np.int32)
        ids = pieces.encode_words(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = len(pool) + np.cumsum(lengths)
        pool = np.concatenate([pool, *ids])
        return np.column_stack([ends - lengths, lengths]).astype(np.int32)
    table = WordTable(stretches, limit=600_000)

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        words = [WORDS.findall(b" " + t.replace(BLANK.encode(), b" ")) if t else [] for t in texts]
        at = table.look_up([w for part in words for w in part])
        if not len(at):
            return [np.empty(0, np.int32)] * len(texts)
        starts, lengths = table.rows[at].T.astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = pool[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([*map(len, words)])][:-1])
    return encode


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every whole text.

    ``pieces`` are the ids that the sentencepiece library gives without added
    special tokens; ``restored`` says whether decoding them gives the text back,
    which fails only for texts that hold the blank mark U+2581 itself. Null and
    empty texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def make():
        pieces = shared.value
        run = encoder(pieces)

        def work(texts):
            ids = run(texts)
            return {"pieces": ids, "n_pieces": [*map(len, ids)],
                    "restored": [pieces.decode(i) == t for i, t in zip(ids, texts)]}
        return work

    return map_texts(docs, make, "pieces array<int>, n_pieces long, restored boolean")


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document under ``root``."""
    return encode(spark.read.parquet(f"{root}/documents.parquet"), model_file or default_model())
