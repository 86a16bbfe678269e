"""Range lookup as an equi-join on buckets.

Spark has no range join: ``id BETWEEN lo AND hi`` against a table of ranges
plans as a nested loop over every (row, range) pair. Here each range is cut
into at most ``max_buckets + 2`` fixed-width buckets, rows are bucketed the
same way, and the lookup becomes an equi-join on the bucket followed by the
exact BETWEEN test. The bucket width is a scalar subquery over the ranges, so
wide ranges never explode into many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_lookup(rows: DataFrame, value_col: str, ranges: DataFrame, lo: str, hi: str,
                 payload: list[str], max_buckets: int = 64) -> DataFrame:
    """``rows`` with the ``payload`` columns of the range holding ``value_col``.

    Rows in no range keep NULL payload (left join). Ranges must not overlap.
    """
    width = ranges.select(F.greatest(F.lit(1).cast("bigint"), F.max(
        (F.col(hi) - F.col(lo) + 1) / max_buckets).cast("bigint"))).scalar()
    buckets = ranges.select(
        *payload, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.floor(F.col(lo) / width).cast("bigint"),
                             F.floor(F.col(hi) / width).cast("bigint"))).alias("_bucket"))
    # at most max_buckets + 2 rows per range, so the bucket table is broadcast
    buckets = F.broadcast(buckets)
    keyed = rows.withColumn("_bucket", F.floor(F.col(value_col) / width).cast("bigint"))
    cond = ((keyed["_bucket"] == buckets["_bucket"])
            & keyed[value_col].between(buckets["_lo"], buckets["_hi"]))
    return keyed.join(buckets, cond, "left").drop("_bucket", "_lo", "_hi")
