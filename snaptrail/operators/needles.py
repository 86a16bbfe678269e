"""Rows beside the search terms that occur in their text, without comparing all with all.

Each term is filed under its first few characters. A text is looked up under each short
piece it contains, which is an ordinary equi-join; the terms found are then searched for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def matching(rows: DataFrame, text: str, terms: DataFrame, needle: str) -> DataFrame:
    """``rows`` with the columns of each row of ``terms`` whose ``needle`` is in ``text``, case-sensitive.

    An empty needle is in every text; NULL is in none and holds none. ``rows`` may be a stream.
    """
    filed = terms.withColumn("_piece", F.substring(needle, 1, PIECE))
    starts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def of_length(n: int) -> Column:
        return F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(n)))

    pieces = F.concat(F.array(F.lit("")), *map(of_length, range(1, PIECE + 1)))
    return rows.where(F.col(text).isNotNull()).withColumn("_piece", F.explode(F.array_distinct(pieces))) \
        .join(filed, "_piece").where(F.contains(F.col(text), F.col(needle))).drop("_piece")
