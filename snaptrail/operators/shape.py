"""Reshaping a list before it is stored: per-key collapse and top-k.

These replace the grouped, sorted and capped request the list used to be
fetched with; here they run over a table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collapse_by_key(df: DataFrame, keys, cols) -> DataFrame:
    """One row per key holding the MIN of each column, each taken on its own.

    NULLs are ignored, so a column NULL in every row of a key stays NULL; a
    result row may match no input row. Strings compare by code point. The
    aggregate combines map-side, so a hot key costs one partial row per task.
    """
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def top_n(df: DataFrame, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column first.

    ``orderBy(...).limit(n)`` plans as a take-ordered: every task keeps only
    its own best ``n`` rows, so at most ``n`` rows per task ever move. The
    window that numbers them runs over those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)
