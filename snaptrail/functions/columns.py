"""Small column-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add ``cols`` computed exactly once per row.

    The optimizer inlines a projected expression into every place that uses
    it, including filters pushed below the projection. For a cheap expression
    that is free; for parsing a 100 KB document it multiplies the work. Values
    produced by a one-element generator are a barrier to both rewrites, so
    each expression here runs once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
