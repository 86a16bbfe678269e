"""Per-key histories across snapshots: validity intervals, moves, returns.

All of these work on keyed snapshots (one row per snapshot date and key) and
number the snapshot dates from a tiny broadcast index, so "consecutive"
means adjacent in the list of all snapshot dates. Windows partition by key;
a key's partition holds at most one row per snapshot date, so its size is
bounded by the number of runs, never by how many rows the key has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_differs(a, b):
    return ~a.eqNullSafe(b)


def validity_intervals(keyed: DataFrame, index: DataFrame, keys, value_cols) -> DataFrame:
    """Collapse usable keyed rows into maximal runs of equal values.

    ``keyed`` has ``snapshot_date``, the keys, ``ok`` and ``row`` (struct).
    A version ends where the key vanishes, is unusable, or changes value;
    ``valid_to`` is the snapshot date after its last one (NULL at the end).
    """
    idx = F.broadcast(index)
    rows = (keyed.where("ok").join(idx, "snapshot_date")
            .select("snapshot_date", "idx", "next_date", *keys,
                    *[F.col("row")[c].alias(c) for c in value_cols]))
    w = Window.partitionBy(*keys).orderBy("idx")
    vals = F.struct(*value_cols)
    prev_idx = F.lag("idx").over(w)
    prev_vals = F.lag(vals).over(w)
    starts = rows.withColumn(
        "_start",
        (prev_idx.isNull() | (F.col("idx") != prev_idx + 1) | _null_safe_differs(vals, prev_vals)).cast("int"))
    grouped = starts.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy(*keys, "_version")
            .agg(F.min("snapshot_date").alias("valid_from"),
                 F.max_by("next_date", "idx").alias("valid_to"),
                 F.first(vals).alias("_vals"))
            .select(*keys, "valid_from", "valid_to", *[F.col("_vals")[c].alias(c) for c in value_cols]))


def usable_moves(keyed: DataFrame, keys, value_col: str) -> DataFrame:
    """Per key: usable snapshots, value moves between consecutive usable ones,
    and the first and last value."""
    rows = keyed.where("ok").select("snapshot_date", *keys, F.col("row")[value_col].alias("v"))
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    prev = F.lag("v").over(w)
    has_prev = F.row_number().over(w) > 1
    marked = rows.withColumn("_moved", (has_prev & _null_safe_differs(F.col("v"), prev)).cast("long"))
    return (marked.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.sum("_moved").alias("n_moves"),
                 F.min_by("v", "snapshot_date").alias("first_value"),
                 F.max_by("v", "snapshot_date").alias("last_value")))


def returns_after_gap(listed: DataFrame, index: DataFrame, keys) -> DataFrame:
    """Keys that are listed again after missing one or more snapshot dates.

    ``listed`` has one row per (snapshot_date, key). Returns ``return_date``,
    ``missed`` (snapshot dates skipped just before) and ``last_seen``.
    """
    rows = listed.join(F.broadcast(index), "snapshot_date").select("snapshot_date", "idx", *keys)
    w = Window.partitionBy(*keys).orderBy("idx")
    prev_idx, prev_date = F.lag("idx").over(w), F.lag("snapshot_date").over(w)
    gaps = rows.select(*keys, F.col("snapshot_date").alias("return_date"),
                       (F.col("idx") - prev_idx - 1).cast("int").alias("missed"),
                       prev_date.alias("last_seen"))
    return gaps.where(F.col("missed") > 0)


def adjacent_pairs(keyed: DataFrame, pairs: DataFrame, keys) -> DataFrame:
    """Join each usable keyed row to the same key's usable row on the previous
    snapshot date: ``change_date``, keys, ``cur`` and ``prev`` structs."""
    p = F.broadcast(pairs)
    ok = keyed.where("ok")
    cur = ok.join(p, ok["snapshot_date"] == p["change_date"]).select("change_date", *keys, F.col("row").alias("cur"))
    prev = ok.join(p, ok["snapshot_date"] == p["prev_date"]).select("change_date", *keys, F.col("row").alias("prev"))
    cond = [cur["change_date"] == prev["change_date"]] + [cur[k].eqNullSafe(prev[k]) for k in keys]
    return cur.join(prev, reduce(lambda a, b: a & b, cond), "inner").select(
        cur["change_date"], *[cur[k] for k in keys], "cur", "prev")

