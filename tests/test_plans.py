"""Plan shape and estimate accuracy: what makes the jobs hold up at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snaptrail.operators import snapshots as snap
from snaptrail.plans import issues, landing
from snaptrail.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_diff_has_no_nested_loop_or_python(spark, sf001):
    p = plan(issues.track_changes_range(spark, sf001))
    assert "NestedLoop" not in p and "Python" not in p and "ArrowEval" not in p
    assert "BroadcastHashJoin" in p   # the per-day run list, not the history, is broadcast


def test_range_diff_shuffles_by_day_and_key_then_by_key(spark, sf001):
    p = plan(issues.track_changes_range(spark, sf001))
    assert "FullOuter" not in p and "SortMergeJoin" not in p
    assert sum("hashpartitioning(" in line and "issue_id" in line for line in p.splitlines()) == 2


def test_single_day_lookup_pushes_time_range_into_the_scan(spark, sf001):
    df = snap.snapshot_on(read_table(spark, sf001, "issues_raw"), "2024-03-19")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(fetch_timestamp), GreaterThanOrEqual(fetch_timestamp" in p


def test_partitioned_history_prunes_partitions(spark, sf001, tmp_path):
    h = read_table(spark, sf001, "issues_raw")
    h.withColumn("snapshot_date", F.to_date("fetch_timestamp")).write.partitionBy("snapshot_date") \
        .parquet(str(tmp_path / "h"))
    part = spark.read.parquet(str(tmp_path / "h"))
    p = plan(snap.snapshot_on(part, "2024-03-19"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in p
    assert snap.snapshot_on(part, "2024-03-19").count() == snap.snapshot_on(h, "2024-03-19").count()


def test_html_path_stays_in_the_jvm(spark, sf001):
    p = plan(landing.extract_html_table(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_keyed_snapshots_shuffle_the_history_once(spark, sf001):
    from snaptrail.operators import diff
    from snaptrail.spec import ISSUES

    p = plan(diff.keyed_snapshots(snap.daily_snapshots(read_table(spark, sf001, "issues_raw")), ISSUES))
    # one exchange for the per-day run list (one timestamp column), one for the
    # per-key aggregate; the run list reaches the history as a broadcast
    assert p.count("Exchange hashpartitioning") == 2
    assert p.count("BroadcastExchange") == 1


def test_daily_run_reads_only_the_days_it_compares(spark, sf001):
    from snaptrail.operators import snapshots

    h = read_table(spark, sf001, "issues_raw")
    p = plan(snapshots.on_days(h, ["2024-04-14"]))
    assert "PushedFilters: [IsNotNull(fetch_timestamp), GreaterThanOrEqual(fetch_timestamp" in p


def test_partitioned_history_gives_the_same_columns(spark, sf0001, tmp_path):
    history = spark.read.parquet(f"{sf0001}/issues_raw.parquet")
    history.withColumn("snapshot_date", F.to_date("fetch_timestamp")) \
        .write.partitionBy("snapshot_date").parquet(f"{tmp_path}/issues_raw.parquet")
    for job in (issues.latest_snapshot, issues.issue_list_as_of, issues.new_keys):
        stored, plain = job(spark, str(tmp_path)), job(spark, sf0001)
        assert stored.columns == plain.columns and stored.count() == plain.count()


def test_catalog_jobs_do_not_shuffle_bodies(spark, sf0001):
    for job in (landing.scan_sources, landing.url_mismatch_report):
        assert "body" not in plan(job(spark, sf0001))
