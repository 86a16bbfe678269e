"""Writes are idempotent: re-running a day leaves logs, markers and histories as they were."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from snaptrail.plans import issues, landing
from snaptrail.sinks import tables as sink
from snaptrail.sources.tables import ISSUE_CHANGES, read_table


def bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_change_log_day_is_replaced_not_appended(spark, sf001):
    folder = tempfile.mkdtemp(prefix="log-")
    first = bag(issues.write_change_log(spark, sf001, folder=folder))
    second = bag(issues.write_change_log(spark, sf001, folder=folder))
    assert first == second
    stored = read_table(spark, sf001, "issue_changes")
    others = stored.where(F.col("change_date") != dt.date(2024, 3, 19)).count()
    log = issues.write_change_log(spark, sf001, folder=folder)
    assert log.where(F.col("change_date") != dt.date(2024, 3, 19)).count() == others


def test_empty_day_empties_its_partition(spark, sf001):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    stored = read_table(spark, sf001, "issue_changes")
    sink.seed_versions(spark, stored, path, "change_date")
    day = stored.agg(F.max("change_date")).collect()[0][0]
    before = sink.read_current(spark, path, ISSUE_CHANGES, "change_date")
    assert before.count() == stored.count()
    sink.write_versions(spark, spark.createDataFrame([], ISSUE_CHANGES), path, "change_date", [day])
    after = sink.read_current(spark, path, ISSUE_CHANGES, "change_date")
    assert after.where(F.col("change_date") == day).count() == 0
    assert after.count() == stored.where(F.col("change_date") != day).count()
    # the earlier version is still stored, only no longer read
    assert spark.read.parquet(path).where(F.col("change_date") == day).count() > 0


def test_history_append_skips_runs_it_already_has(spark, sf001):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    rows = read_table(spark, sf001, "issues_raw")
    sink.append_runs(spark, rows, path, rows.schema)
    sink.append_runs(spark, rows, path, rows.schema)
    assert spark.read.parquet(path).count() == rows.count()
    assert "snapshot_date" in spark.read.parquet(path).columns


def test_append_snapshot_adds_each_accepted_run(spark, sf001):
    hist = read_table(spark, sf001, "issues_raw").count()
    decoded = landing.ingest_issue_payloads(spark, sf001).count()
    assert landing.append_snapshot(spark, sf001).count() == hist + decoded


def test_documents_fetched_at_the_same_moment_are_all_kept(spark, sf001):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    rows = read_table(spark, sf001, "issues_raw").limit(5)
    for doc_id in (1, 2, 2):
        sink.append_runs(spark, rows.withColumn("doc_id", F.lit(doc_id).cast("bigint")), path, rows.schema)
    assert spark.read.parquet(path).count() == 10


def test_appending_to_a_live_history_twice_adds_nothing(spark, sf001):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    first = landing.append_snapshot(spark, sf001, path).count()
    assert first == landing.ingest_issue_payloads(spark, sf001).count()
    assert landing.append_snapshot(spark, sf001, path).count() == first


def test_an_append_looks_runs_up_in_its_list_and_not_in_the_history(spark, sf001):
    path = tempfile.mkdtemp(prefix="ledger-") + "/h"
    rows = read_table(spark, sf001, "issues_raw").where("fetch_timestamp < '2024-03-04'")
    days = [r[0] for r in rows.select(F.to_date("fetch_timestamp")).distinct().collect()]
    sink.append_runs(spark, rows, path, rows.schema)
    known = sink.stored_runs(spark, path, days[:1], rows.schema)
    assert known.count() == 1
    assert all("/_runs/" in f or "/_appends/" in f for f in known.inputFiles())

    # an append that was cut off after its rows were stored, before it was confirmed
    spark.createDataFrame([(dt.datetime(2024, 3, 1, 6), None, "cut off", days[0])], sink.LEDGER) \
        .write.mode("append").partitionBy("snapshot_date").parquet(f"{path}/{sink.RUNS}")
    before = spark.read.parquet(path).count()
    sink.append_runs(spark, rows, path, rows.schema)
    assert spark.read.parquet(path).count() == before == rows.count()


def test_only_the_current_version_of_a_day_is_opened(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/log"
    day, other = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    for title in "abcd":
        row = (1, None, None, None, title, None, None, None, None, dt.datetime(2024, 3, 5), "NEW", day)
        rows = spark.createDataFrame([row, (*row[:-1], other)] if title == "a" else [row], ISSUE_CHANGES)
        sink.write_versions(spark, rows, path, "change_date", [day, other] if title == "a" else [day])
    log = sink.read_current(spark, path, ISSUE_CHANGES, "change_date")
    assert sorted((r.title, r.change_date) for r in log.collect()) == [("a", other), ("d", day)]
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [concat(" in plan and "DataFilters: []" in plan and "Join" not in plan
    assert sink.replaced_versions(spark, path).count() == 3


APPEND = """
import sys
from pyspark.sql import functions as F
from snaptrail.session import build_session
from snaptrail.sinks import tables as sink

spark = build_session("local[2]", conf={"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + sys.argv[1],
                                        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
                                        "spark.sql.shuffle.partitions": "300"})
rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 512).alias("title"),
                                   F.timestamp_seconds(1_710_000_000 + F.col("id") % 3 * 86_400).alias("fetch_timestamp"))
sink.append_runs(spark, rows, sys.argv[1] + "/history", rows.schema)
assert spark.read.parquet(sys.argv[1] + "/history").groupBy("snapshot_date").count().where("count = 100000").count() == 3
assert spark.conf.get(sink.OPEN_FILES) == "0"
spark.stop()
"""


def test_an_append_does_not_hold_its_rows_in_memory(tmp_path):
    root = str(Path(__file__).parents[1])
    subprocess.run([sys.executable, "-c", APPEND, str(tmp_path)], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root})
    events = [json.loads(line) for f in tmp_path.iterdir() if f.is_file() for line in f.open()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    writers = [t for t in tasks if t["Output Metrics"]["Records Written"] > 1000]
    assert sum(t["Output Metrics"]["Records Written"] for t in writers) == 300_000
    dealers = [t for t in tasks if t["Shuffle Write Metrics"]["Shuffle Records Written"] > 1000]
    assert dealers and max(t["Peak Execution Memory"] for t in writers + dealers) < 10_000_000
