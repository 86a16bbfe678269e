"""Jobs over the known-issues snapshot history.

Each public function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame; keyword parameters carry the days a job
looks at. The diff rules are those of :data:`snaptrail.spec.ISSUES`: key
``issue_id`` (NULL ids never take part), exact repeats count once, a key with
conflicting rows in a snapshot sits out every comparison with that snapshot,
and the seven compared columns match NULL-safely and exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snaptrail.operators import diff, shape
from snaptrail.operators import snapshots as snap
from snaptrail.session import work_dir
from snaptrail.sinks import tables as sink
from snaptrail.sources.tables import ISSUE_CHANGES, read_table
from snaptrail.spec import ISSUES, ISSUES_LEGACY

COLUMNS = list(ISSUES.columns)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issues_raw")


def track_changes_range(spark: SparkSession, root: str, start="2024-03-10", end="2024-03-20") -> DataFrame:
    """NEW / DELETED / CHANGED issues of every snapshot day in ``[start, end]``."""
    return diff.track_changes(_history(spark, root), ISSUES, start, end)


def issues_change_backfill(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The whole issues change log rebuilt from the history, one set per day,
    stored partitioned by change date (each day equals a one-day run).

    Every snapshot day gets a version, so a day that now has no changes reads
    as empty even where an earlier log held rows.
    """
    path = f"{folder or work_dir(spark, 'issues-backfill')}/log"
    history = _history(spark, root)
    days = snap.daily_runs(history).select("snapshot_date")
    sink.write_versions(spark, diff.track_changes(history, ISSUES), path, "change_date", days)
    return sink.read_current(spark, path, ISSUE_CHANGES, "change_date")


def write_change_log(spark: SparkSession, root: str, as_of="2024-03-19", folder: str | None = None) -> DataFrame:
    """The issues change log after storing the changes of ``as_of``.

    The log is partitioned by change date and starts as the stored log. The
    day's changes become the ``as_of`` partition's newest version (an empty
    one when the day has no changes), so running the day again leaves the
    same log, and no earlier write is deleted.
    """
    path = f"{folder or work_dir(spark, 'issues-log')}/log"
    sink.seed_versions(spark, read_table(spark, root, "issue_changes"), path, "change_date")
    sink.write_versions(spark, diff.diff_day(_history(spark, root), ISSUES, as_of), path, "change_date", [as_of])
    return sink.read_current(spark, path, ISSUE_CHANGES, "change_date")


def late_run_correction(spark: SparkSession, root: str, late_run="2024-03-12 00:00:00",
                        folder: str | None = None) -> DataFrame:
    """What a run that arrived late changes in the log: rows ``withdrawn`` and rows ``added``.

    The history and log under ``folder`` start without the run. Its rows are then appended,
    and only its own day and the next one with a snapshot are diffed and written again, from
    the partitions of these days and the one before. A run that is there already, that a
    later one on its day replaces, or that ``root`` lacks changes nothing.
    """
    folder = folder or work_dir(spark, "late-run")
    history_path, log_path = f"{folder}/history", f"{folder}/log"
    late = F.col("fetch_timestamp") == snap.ts_lit(late_run)
    stored = StructType([*ISSUES.schema.fields, StructField("snapshot_date", DateType())])
    if not sink.exists(spark, f"{log_path}/{sink.VERSIONS}"):
        sink.append_runs(spark, _history(spark, root).where(~late), history_path, ISSUES.schema)
        early = spark.read.schema(stored).parquet(history_path)
        sink.write_versions(spark, diff.track_changes(early, ISSUES), log_path, "change_date",
                            snap.daily_runs(early).select("snapshot_date"))
    day = str(late_run)[:10]
    before = sink.read_current(spark, log_path, ISSUE_CHANGES, "change_date")  # keeps to the versions of now
    sink.append_runs(spark, _history(spark, root).where(late), history_path, ISSUES.schema)
    history = spark.read.schema(stored).parquet(history_path)
    following = history.where(F.col("snapshot_date") > snap.day_lit(day)).agg(F.min("snapshot_date")).first()[0]
    affected = [day] if following is None else [day, following.isoformat()]
    sink.write_versions(spark, diff.track_changes(history, ISSUES, day, affected[-1]), log_path, "change_date", affected)
    old, new = (log.where(F.col("change_date").isin([snap.day_lit(d) for d in affected]))
                for log in (before, sink.read_current(spark, log_path, ISSUE_CHANGES, "change_date")))
    return old.subtract(new).select(F.lit("withdrawn").alias("action"), "*") \
        .unionByName(new.subtract(old).select(F.lit("added").alias("action"), "*"))


def net_changes_between(spark: SparkSession, root: str, from_day="2024-03-01", to_day="2024-04-14") -> DataFrame:
    """Differences between the snapshots of two days, ignoring the days between."""
    h = _history(spark, root)
    return diff.diff_snapshots(snap.snapshot_on(h, to_day), snap.snapshot_on(h, from_day), ISSUES, to_day)


def legacy_calendar_diff(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """One day's changes where "previous" means the calendar day before."""
    return diff.diff_day(_history(spark, root), ISSUES, as_of, previous="calendar")


def legacy_null_unsafe_diff(spark: SparkSession, root: str, as_of="2024-03-02") -> DataFrame:
    """One day's changes under the old rules: plain equality, no fixed date,
    CHANGED only for rows with a URL."""
    return diff.diff_day(_history(spark, root), ISSUES_LEGACY, as_of)


def issue_list_as_of(spark: SparkSession, root: str, at="2024-03-17 12:00:00") -> DataFrame:
    """The list exactly as last fetched at or before ``at``."""
    return snap.snapshot_as_of(_history(spark, root), at)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest fetched list, by issue id descending (NULL ids last)."""
    return snap.latest_snapshot(_history(spark, root)).orderBy(F.col("issue_id").desc_nulls_last())


def snapshot_pair(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """The current and previous snapshots of ``as_of``, tagged by ``side``.

    Empty when ``as_of`` itself has no snapshot.
    """
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    prev = prev.where(cur.exists())
    return (cur.select(F.lit("current").alias("side"), *COLUMNS)
            .unionByName(prev.select(F.lit("previous").alias("side"), *COLUMNS)))


def daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot per UTC day, the day's last run winning; repeats collapse."""
    return snap.daily_snapshots(_history(spark, root)).distinct()


def new_keys(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """Distinct current rows whose issue id was absent from the previous snapshot."""
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    return diff.new_keys(cur, prev, ISSUES)


def deleted_keys(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """Distinct previous rows whose issue id is absent now."""
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    return diff.deleted_keys(cur, prev, ISSUES)


def _changed(spark: SparkSession, root: str, as_of) -> DataFrame:
    return (diff.diff_day(_history(spark, root), ISSUES, as_of)
            .where(F.col("change") == diff.CHANGED).select(*COLUMNS))


def changed_rows(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """Issues present on both days whose compared values differ (current values)."""
    return _changed(spark, root, as_of)


def suppress_logged(spark: SparkSession, root: str, as_of="2024-03-19") -> DataFrame:
    """CHANGED candidates for ``as_of`` whose id the stored log lacks that day."""
    log = read_table(spark, root, "issue_changes")
    return diff.suppress_logged(_changed(spark, root, as_of), log, ISSUES.keys, as_of)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per daily snapshot, issue ids carrying two or more distinct rows."""
    return diff.key_violations(snap.daily_snapshots(_history(spark, root)), ISSUES)


def collapse_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per issue id over the whole history, each column its own MIN."""
    return shape.collapse_by_key(_history(spark, root).where(F.col("issue_id").isNotNull()),
                                 ["issue_id"], COLUMNS[1:])


def top_n_recent_issues(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The ``n`` most recently published issues of the latest snapshot."""
    latest = snap.latest_snapshot(_history(spark, root)).where(F.col("issue_id").isNotNull())
    collapsed = shape.collapse_by_key(latest, ["issue_id"], COLUMNS[1:])
    return shape.top_n(collapsed, [F.col("issue_published_date").desc_nulls_last(),
                                   F.col("issue_id").asc()], n)
