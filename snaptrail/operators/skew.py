"""Joins that stay balanced when one key holds a large share of the rows.

A single issue id can carry a tenth or more of a snapshot (one incident
listed per affected component). A plain shuffle join sends all of that key's
rows to one task. Here the hot keys are found first: keys holding more than
``share`` of the left side's rows, so there are at most ``1 / share`` of
them, which bounds the list that is broadcast. Each hot key's left rows are
spread over ``salts`` sub-keys by a hash of the whole row, and only the hot
keys' right rows are copied once per sub-key; every other key joins as
usual. The result is the same as the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
SALTS = 32


def hot_keys(df: DataFrame, keys, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of ``df``'s rows (at most ``1/share``)."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > total * F.lit(share)).select(*keys)


def skew_join(left: DataFrame, right: DataFrame, keys, how: str,
              share: float = HOT_SHARE, salts: int = SALTS) -> DataFrame:
    """``left.join(right, keys, how)`` with hot keys split over ``salts`` tasks.

    ``how`` is ``left_semi``, ``left_anti``, ``inner`` or ``left``; keys match
    by plain equality, so NULL keys never match (as in the plain join).
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(left, keys, share).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (left.join(hot, keys, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
                   .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = (right.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(copies)).drop("_hot"))
    joined = salted_left.join(salted_right, keys + ["_salt"], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*left.columns)
    return joined.select(*left.columns, *[c for c in right.columns if c not in keys])
