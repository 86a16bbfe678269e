"""Reading snapshots out of an append-only history.

A history holds one full copy of a list per fetch run. A *snapshot* is the set
of rows of one run; the *daily snapshot* of a UTC date is the run with that
date's greatest ``fetch_timestamp`` (a later run the same day replaces an
earlier one, and a fetch at exactly 00:00:00 belongs to that date).

Single-day lookups filter on a literal time range first, so the scan reads
only the matching row groups (and, for a history partitioned by
``snapshot_date``, only the matching partitions); the run to keep is then
picked with a scalar subquery on ``max(fetch_timestamp)``. Whole-history
lookups compute the per-day winning run as a tiny aggregate and semi-join the
history against it, which keeps the large side free of any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TS = "fetch_timestamp"


def day_lit(day) -> Column:
    """A UTC date literal from ``date`` / ``'yyyy-MM-dd'``."""
    if isinstance(day, dt.datetime):
        day = day.date()
    if isinstance(day, dt.date):
        day = day.isoformat()
    return F.lit(day).cast("date")


def ts_lit(moment) -> Column:
    if isinstance(moment, dt.datetime):
        moment = moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(moment)).cast("timestamp")


def snapshot_date(ts: str = TS) -> Column:
    """UTC calendar date of a fetch timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(ts))


def day_start(day) -> Column:
    """Midnight (UTC) at the start of ``day`` as a timestamp literal."""
    return day_lit(day).cast("timestamp")


def _in_days(history: DataFrame, first, last_exclusive) -> DataFrame:
    """Rows fetched in ``[first, last_exclusive)``, both UTC dates.

    Prunes ``snapshot_date`` partitions when the history has them.
    """
    cond = (F.col(TS) >= day_start(first)) & (F.col(TS) < day_start(last_exclusive))
    if "snapshot_date" in history.columns:
        cond = cond & (F.col("snapshot_date") >= day_lit(first)) & \
            (F.col("snapshot_date") < day_lit(last_exclusive))
    return history.where(cond)


def _at_latest(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` at its greatest fetch timestamp (empty if none).

    The equality on the subquery's result reaches the Parquet scan as a
    runtime filter; on a history partitioned by ``snapshot_date`` the same
    value also prunes partitions.
    """
    latest = rows.select(F.max(TS)).scalar()
    cond = F.col(TS) == latest
    if "snapshot_date" in rows.columns:
        cond = cond & (F.col("snapshot_date") == F.to_date(latest))
    return rows.where(cond).drop("snapshot_date")  # how a history is stored does not change its columns


def snapshot_on(history: DataFrame, day) -> DataFrame:
    """The daily snapshot of UTC date ``day``: rows of its last run."""
    day = dt.date.fromisoformat(str(day)[:10])
    return _at_latest(_in_days(history, day, day + dt.timedelta(days=1)))


def snapshot_before(history: DataFrame, day) -> DataFrame:
    """The daily snapshot of the last date before ``day`` that has one.

    The last run before ``day`` 00:00 is exactly the last run of that date.
    """
    cond = F.col(TS) < day_start(day)
    if "snapshot_date" in history.columns:
        cond = cond & (F.col("snapshot_date") < day_lit(day))
    return _at_latest(history.where(cond))


def snapshot_as_of(history: DataFrame, moment) -> DataFrame:
    """All rows of the last run fetched at or before ``moment``, as stored."""
    return _at_latest(history.where(F.col(TS) <= ts_lit(moment)))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """All rows of the most recent run, as stored."""
    return _at_latest(history)


def snapshot_pair(history: DataFrame, as_of, previous: str = "last") -> tuple[DataFrame, DataFrame]:
    """Current and previous snapshots for ``as_of``.

    ``previous='last'`` takes the last earlier date that has a snapshot;
    ``previous='calendar'`` takes the calendar day before, which is empty
    after a missed day.
    """
    day = dt.date.fromisoformat(str(as_of)[:10])
    cur = snapshot_on(history, day)
    if previous == "last":
        prev = snapshot_before(history, day)
    elif previous == "calendar":
        prev = snapshot_on(history, day - dt.timedelta(days=1))
    else:
        raise ValueError(f"previous must be 'last' or 'calendar', not {previous!r}")
    return cur, prev


def daily_runs(history: DataFrame) -> DataFrame:
    """One row per UTC date with runs: ``snapshot_date, run_ts, n_runs``.

    A partial aggregate over one column; its output has one row per calendar
    date of the history, which is what makes it safe to broadcast below.
    """
    return (history.groupBy(snapshot_date().alias("snapshot_date"))
            .agg(F.max(TS).alias("run_ts"), F.count_distinct(TS).alias("n_runs")))


def daily_snapshots(history: DataFrame) -> DataFrame:
    """Every daily snapshot, with its ``snapshot_date`` as the first column.

    Rows are kept as stored (repeats included); the run list is broadcast,
    bounded by one row per calendar date.
    """
    winners = F.broadcast(daily_runs(history).select(F.col("run_ts").alias(TS)))
    kept = history.join(winners, on=TS, how="left_semi")
    cols = [c for c in history.columns if c != "snapshot_date"]
    return kept.select(snapshot_date().alias("snapshot_date"), *cols)


def date_pairs(history: DataFrame) -> DataFrame:
    """``change_date, prev_date`` for every snapshot date of the history.

    ``prev_date`` is the latest earlier date with a snapshot (NULL for the
    first). The global window runs over the per-date run list only.
    """
    w = Window.orderBy("snapshot_date")
    return (daily_runs(history)
            .select(F.col("snapshot_date").alias("change_date"),
                    F.lag("snapshot_date").over(w).alias("prev_date")))


def snapshot_before_day(history: DataFrame, day: Column) -> DataFrame:
    """Like :func:`snapshot_before`, for a day computed at run time (a scalar
    subquery such as the log's last change date)."""
    return _at_latest(history.where(F.col(TS) < day.cast("date").cast("timestamp")))


def snapshot_index(history: DataFrame) -> DataFrame:
    """``snapshot_date, idx, next_date``: every snapshot date numbered from 0
    in time order, with the following snapshot date (NULL for the last).

    Built on the per-date run list, so it stays tiny and is broadcast where
    it is joined back.
    """
    w = Window.orderBy("snapshot_date")
    return (daily_runs(history).select(
        "snapshot_date",
        (F.row_number().over(w) - 1).alias("idx"),
        F.lead("snapshot_date").over(w).alias("next_date")))


def on_days(history: DataFrame, days) -> DataFrame:
    """Rows fetched on any of ``days`` (UTC dates), as literal time ranges that
    reach the Parquet scan (and prune ``snapshot_date`` partitions)."""
    days = sorted({dt.date.fromisoformat(str(d)[:10]) for d in days})
    if not days:
        return history.limit(0)
    conds = []
    for d in days:
        nxt = d + dt.timedelta(days=1)
        c = (F.col(TS) >= day_start(d)) & (F.col(TS) < day_start(nxt))
        if "snapshot_date" in history.columns:
            c = c & (F.col("snapshot_date") == day_lit(d))
        conds.append(c)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return history.where(cond)
