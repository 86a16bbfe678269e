"""Whole texts in Arrow batches, their words, and values kept per distinct word.

Words are runs of characters other than ASCII white space (``\\x20`` and
``\\x09``-``\\x0D``), which is what ``bytes.split()`` cuts at. Texts stay UTF-8
bytes until a step needs characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``size`` bytes; one text is never cut."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
    part = np.cumsum(lengths) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], dict]], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns computed from each whole text, beside the ``keep`` columns.

    ``make()`` runs once per task and returns a function from a list of UTF-8
    texts (a null text is empty) to a dict of new columns in ``schema``.
    """
    kept = docs.select(*keep)
    out = StructType([*kept.schema.fields, *_parse_datatype_string(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                texts = [t or b"" for t in part.column("text").to_pylist()]
                new = work(texts)
                columns = [part.column(f.name).cast(f.type) if f.name in keep else pa.array(new[f.name], f.type)
                           for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, F.col("text").cast("binary").alias("text")).mapInArrow(run, out)


def code_points(texts: list[bytes], before: str = "", after: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and where each text starts in it."""
    decoded = [before + t.decode("utf-8", "replace") + after for t in texts]
    starts = np.cumsum([0, *map(len, decoded)])
    joined = "".join(decoded).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype="<u4"), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; empty stretches give 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


class WordTable:
    """One row of numbers per distinct word, computed when a task first meets it.

    ``compute`` maps a list of new words to an array with a row for each. The
    table starts afresh once it holds ``limit`` words or ``limit_bytes`` of text,
    so its memory does not grow with the vocabulary.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 250_000,
                 limit_bytes: int = 24 << 20):
        self.compute, self.limit, self.limit_bytes = compute, limit, limit_bytes
        self.index: dict[bytes, int] = {}
        self.rows, self.held = None, 0

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The row number of each word in ``rows``; valid until the next call."""
        distinct = set(words)
        new = list(distinct.difference(self.index))
        if new:
            if len(self.index) + len(new) > self.limit or self.held > self.limit_bytes:
                self.index, self.rows, self.held, new = {}, None, 0, list(distinct)
            values, n = self.compute(new), len(self.index)
            if self.rows is None or n + len(new) > len(self.rows):
                rows = np.empty((max(2 * (n + len(new)), 1024), *values.shape[1:]), values.dtype)
                if n:
                    rows[:n] = self.rows[:n]
                self.rows = rows
            self.rows[n:n + len(new)] = values
            self.index.update(zip(new, range(n, n + len(new))))
            self.held += sum(map(len, new))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


def all_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in one list, and where each text starts in it."""
    split = [t.split() for t in texts]
    return [w for words in split for w in words], np.cumsum([0, *map(len, split)])
