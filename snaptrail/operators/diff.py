"""Change detection between snapshots.

Two families live here:

* Row-identity diffs (``new_rows``, ``deleted_rows``, ``moved_rows``,
  ``new_keys``, ``deleted_keys``): anti and semi joins between two snapshots.
* Keyed diffs (``keyed_snapshots`` + ``diff_keyed``): each snapshot is first
  reduced to exactly one row per key with a grouped aggregate, and keys that
  carry conflicting rows in a snapshot are flagged there. Over a range of days
  (``track_changes``) each key's days are then read in order, once; two chosen
  snapshots meet in a full outer join on (change day, key) whose both sides are
  unique per key. Either way a hot key can't fan out or pile up in one task. The aggregate itself is skew-safe: the
  distinct count is planned as two partial aggregations, so even a key holding
  a third of a snapshot is collapsed map-side before its single final row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.operators import snapshots as snap
from snaptrail.operators.skew import skew_join
from snaptrail.spec import DatasetSpec

TS = "fetch_timestamp"
NEW, DELETED, CHANGED = "NEW", "DELETED", "CHANGED"


def _match(left: DataFrame, right: DataFrame, cols, null_safe: bool = True) -> Column:
    conds = [(left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


# ---------------------------------------------------------------- row identity

def new_rows(cur: DataFrame, prev: DataFrame, identity, null_safe: bool = True) -> DataFrame:
    """Distinct current rows whose identity columns did not exist before."""
    cur_d = cur.distinct()
    prev_ids = prev.select(*identity).distinct()
    return cur_d.join(prev_ids, _match(cur_d, prev_ids, identity, null_safe), "left_anti")


def deleted_rows(cur: DataFrame, prev: DataFrame, identity, null_safe: bool = True) -> DataFrame:
    """Distinct previous rows whose identity columns are absent now."""
    return new_rows(prev, cur, identity, null_safe)


def moved_rows(cur: DataFrame, prev: DataFrame, entity, attribute) -> DataFrame:
    """Distinct current rows whose (entity, attribute) is new while the entity is not."""
    ident = list(entity) + list(attribute)
    fresh = new_rows(cur, prev, ident)
    prev_entities = prev.select(*entity).distinct()
    return fresh.join(prev_entities, _match(fresh, prev_entities, entity), "left_semi")


def new_keys(cur: DataFrame, prev: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Distinct current rows (passing the guard) whose key was absent before.

    A key can hold many distinct rows (one incident listed per component), so
    the anti join splits hot keys over several tasks.
    """
    cur_d = cur.where(spec.guard()).distinct()
    prev_keys = prev.where(spec.guard()).select(*spec.keys).distinct()
    if spec.keys_not_null:
        return skew_join(cur_d, prev_keys, spec.keys, "left_anti")
    return cur_d.join(prev_keys, _match(cur_d, prev_keys, spec.keys), "left_anti")


def deleted_keys(cur: DataFrame, prev: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Distinct previous rows (passing the guard) whose key is absent now."""
    return new_keys(prev, cur, spec)


def unmatched_rows(cur: DataFrame, prev: DataFrame, identity) -> DataFrame:
    """Current rows, repeats kept, with no plain-equality match before.

    The legacy rule: a NULL in any identity column never matches.
    """
    prev_ids = prev.select(*identity).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in identity])).distinct()
    return cur.join(prev_ids, _match(cur, prev_ids, identity, null_safe=False), "left_anti")


# ------------------------------------------------------------------ keyed diff

def keyed_snapshots(snaps: DataFrame, spec: DatasetSpec, day_col: str = "snapshot_date",
                    count_variants: bool = False) -> DataFrame:
    """One row per (day, key): ``n_rows``, ``ok`` and ``row`` (and ``n_variants``).

    ``snaps`` holds snapshot rows tagged with ``day_col``; rows failing the
    spec's guard are dropped. A key is usable (``ok``) in a snapshot when all
    its rows agree on these columns (``agree``, or the compared ones), i.e. the least and the greatest
    compared tuple are equal, so exact repeats never make a key unusable.
    ``row`` is the key's least row as a struct of every spec column (for a
    usable key, its only variant). This is one shuffle on (day, key) after a
    map-side partial aggregate, so a key holding a third of a snapshot leaves
    each task as a single row.

    ``count_variants`` adds ``n_variants``, the number of distinct compared
    tuples, at the price of a second shuffle (on the tuples themselves).
    """
    cols = list(spec.columns)
    compared = F.struct(*(spec.agree or spec.compare))
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.min(F.struct(compared.alias("_cmp"), *cols)).alias("_least"),
            F.max(compared).alias("_greatest")]
    if count_variants:
        aggs.append(F.count_distinct(compared).alias("n_variants"))
    keyed = snaps.where(spec.guard()).groupBy(day_col, *spec.keys).agg(*aggs)
    extra = ["n_variants"] if count_variants else []
    return keyed.select(
        day_col, *spec.keys, "n_rows", *extra,
        F.struct(*[F.col("_least")[c].alias(c) for c in cols]).alias("row"),
        F.col("_least")["_cmp"].eqNullSafe(F.col("_greatest")).alias("ok"))


def _differs(spec: DatasetSpec, c: Column, p: Column) -> Column:
    if spec.null_safe:
        cmp = F.struct(*[c[x] for x in spec.compare]).eqNullSafe(
            F.struct(*[p[x] for x in spec.compare]))
        diff = ~cmp
    else:
        diff = reduce(lambda a, b: a | b,
                      [F.coalesce(c[x] != p[x], F.lit(True)) for x in spec.compare])
    if spec.require_changed:
        diff = diff & _require(spec.require_changed, c)
    return diff


def _require(expr: str, row: Column) -> Column:
    # ``expr`` names columns of the current row, e.g. "url IS NOT NULL".
    col, _, rest = expr.partition(" ")
    if rest.upper() == "IS NOT NULL":
        return row[col].isNotNull()
    raise ValueError(f"unsupported condition {expr!r}")


def diff_keyed(cur: DataFrame, prev: DataFrame, spec: DatasetSpec, pair_col: str = "pair",
               compared_with: str | None = None) -> DataFrame:
    """Label changes between keyed snapshots joined on (``pair_col``, key).

    Both inputs come from :func:`keyed_snapshots` with a ``pair_col`` naming
    the change day each row takes part in. Keys not usable on either side of
    a pair are left out of that pair. NEW and CHANGED carry the current row,
    DELETED the previous one; ``change_date`` is the pair's day. ``compared_with``
    names a column of ``prev`` to return under that name, the day of the earlier row.
    """
    c, p = cur.alias("cur"), prev.alias("prev")
    on = [F.col(f"cur.{pair_col}") == F.col(f"prev.{pair_col}")] + [
        F.col(f"cur.{k}").eqNullSafe(F.col(f"prev.{k}")) for k in spec.keys]
    joined = c.join(p, reduce(lambda a, b: a & b, on), "full_outer")
    has_cur, has_prev = F.col("cur.row").isNotNull(), F.col("prev.row").isNotNull()
    usable = F.coalesce(F.col("cur.ok"), F.lit(True)) & F.coalesce(F.col("prev.ok"), F.lit(True))
    change = (F.when(has_cur & ~has_prev, F.lit(NEW))
              .when(has_prev & ~has_cur, F.lit(DELETED))
              .when(_differs(spec, F.col("cur.row"), F.col("prev.row")), F.lit(CHANGED)))
    labelled = joined.where(usable).select(
        F.when(has_cur, F.col("cur.row")).otherwise(F.col("prev.row")).alias("row"),
        change.alias("change"),
        F.coalesce(F.col(f"cur.{pair_col}"), F.col(f"prev.{pair_col}")).alias("change_date"),
        *([F.col(f"prev.{compared_with}").alias("compared_with")] if compared_with else []))
    return (labelled.where(F.col("change").isNotNull())
            .select(*[F.col("row")[x].alias(x) for x in spec.columns], *labelled.columns[1:]))


def diff_snapshots(cur: DataFrame, prev: DataFrame, spec: DatasetSpec, change_date) -> DataFrame:
    """NEW / DELETED / CHANGED rows between two snapshots, for one day.

    A day without a current snapshot logs nothing: with no rows at all it
    cannot be told from a failed fetch, and must not turn into deletions.
    """
    day = snap.day_lit(change_date)
    prev = prev.where(cur.exists())
    ck = keyed_snapshots(cur.withColumn("pair", day), spec, "pair")
    pk = keyed_snapshots(prev.withColumn("pair", day), spec, "pair")
    return diff_keyed(ck, pk, spec)


def diff_day(history: DataFrame, spec: DatasetSpec, as_of, previous: str = "last") -> DataFrame:
    """The changes a daily run on ``as_of`` logs."""
    cur, prev = snap.snapshot_pair(history, as_of, previous)
    return diff_snapshots(cur, prev, spec, as_of)


def _range(history: DataFrame, start=None, end=None) -> DataFrame:
    """The history rows a range run reads: up to ``end``, from the last day
    with a run before ``start`` (that day's snapshot is the first "previous")."""
    hist = history
    partitioned = "snapshot_date" in history.columns
    if end is not None:
        after_end = dt.date.fromisoformat(str(end)[:10]) + dt.timedelta(days=1)
        hist = hist.where(F.col(TS) < snap.day_start(after_end))
        if partitioned:
            hist = hist.where(F.col("snapshot_date") < snap.day_lit(after_end))
    if start is not None:
        # the last day before ``start`` with a run is the first day's "previous"
        before = history.where(F.col(TS) < snap.day_start(start)).select(F.max(TS)).scalar()
        lower = F.coalesce(F.to_date(before), snap.day_lit(start))
        hist = hist.where(F.col(TS) >= lower.cast("timestamp"))
        if partitioned:
            hist = hist.where(F.col("snapshot_date") >= lower)
    return hist


def changes_of_keyed(keyed: DataFrame, days: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Changes on every day of ``days`` against the day before it in that list.

    ``keyed`` comes from :func:`keyed_snapshots`, ``days`` from
    :func:`snaptrail.operators.snapshots.snapshot_index`. Each key's days are read in order,
    once: a row is NEW or CHANGED beside the one before it, and DELETED on the next day if
    the key isn't there. A key has at most a row a day, so no key is a large group.
    """
    days = F.broadcast(days.select(F.col("snapshot_date").alias("_day"), "idx", "next_date"))
    by_key = Window.partitionBy(*spec.keys).orderBy("idx")
    placed = keyed.join(days, F.col("snapshot_date") == F.col("_day")).select(
        "idx", "snapshot_date", "next_date", "ok", "row",
        F.lag(F.struct("idx", "ok", "row")).over(by_key).alias("before"), F.lead("idx").over(by_key).alias("after"))
    was_there = F.coalesce(F.col("before.idx") == F.col("idx") - 1, F.lit(False))
    change = F.when(~was_there, NEW).when(F.col("before.ok") & _differs(spec, F.col("row"), F.col("before.row")), CHANGED)
    gone = F.when(F.col("next_date").isNotNull() & ~F.coalesce(F.col("after") == F.col("idx") + 1, F.lit(False)), DELETED)
    events = F.array(F.struct(change.alias("change"), F.col("snapshot_date").alias("change_date")),
                     F.struct(gone.alias("change"), F.col("next_date").alias("change_date")))
    return placed.where("ok").select("row", F.inline(F.filter(events, lambda e: e["change"].isNotNull()))) \
        .select(*[F.col("row")[x].alias(x) for x in spec.columns], "change", "change_date")


def track_changes(history: DataFrame, spec: DatasetSpec, start=None, end=None) -> DataFrame:
    """Changes for every snapshot date in ``[start, end]`` (all dates if unset).

    Each date compares with the latest earlier date that has a snapshot, which
    may lie before ``start``; the first date of the history has every key NEW.
    The result equals the union of one-day runs. History rows are shuffled once
    to collapse each snapshot to a row per key, and these once more by key.
    """
    hist = _range(history, start, end)
    changes = changes_of_keyed(keyed_snapshots(snap.daily_snapshots(hist), spec), snap.snapshot_index(hist), spec)
    if start is not None:
        changes = changes.where(F.col("change_date") >= snap.day_lit(start))
    return changes


def track_changes_with_keys(history: DataFrame, spec: DatasetSpec, start=None, end=None):
    """:func:`track_changes` plus the keyed snapshots it was computed from
    (one row per snapshot date and key), for reports that need both."""
    changes = track_changes(history, spec, start, end)
    return changes, keyed_snapshots(snap.daily_snapshots(_range(history, start, end)), spec)


def key_violations(snaps: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keys holding two or more distinct compared tuples in one daily snapshot."""
    k = keyed_snapshots(snaps, spec, count_variants=True)
    return k.where(~F.col("ok")).select("snapshot_date", *spec.keys, "n_rows", "n_variants")


def suppress_logged(changes: DataFrame, log: DataFrame, keys, as_of) -> DataFrame:
    """Drop candidates whose key the log already holds for ``as_of``, any label."""
    logged = (log.where(F.col("change_date") == snap.day_lit(as_of))
              .select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
              .distinct())
    return changes.join(logged, list(keys), "left_anti")
