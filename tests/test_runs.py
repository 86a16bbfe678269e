"""Daily runs: failed sources never become deletions, re-runs change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from snaptrail.plans import alerts, landing
from snaptrail.sources.tables import (ISSUE_CHANGES, ISSUES_RAW, LANDED_DOCS, ROADMAP_CHANGES, ROADMAP_RAW,
                                      WATCH_SOURCES)
from tests.test_html import render
from tests.test_packed import encode

DAY0 = dt.datetime(2024, 3, 1, 6)
DAY1 = dt.datetime(2024, 3, 2, 6)


def issue(i, status="Active", t=DAY0):
    return (i, dt.date(2024, 1, 1), status, None, f"Issue {i}", "d", f"u/{i}", "Storage", i, t)


@pytest.fixture()
def issues_root(spark):
    """Made-up tables: shard A holds ids 1-99, shard B ids 100-199; B fails on the landed day."""
    root = tempfile.mkdtemp(prefix="issues-run-")
    history = [issue(1), issue(2), issue(101), issue(102)]
    spark.createDataFrame(history, ISSUES_RAW).write.parquet(os.path.join(root, "issues_raw.parquet"))
    spark.createDataFrame([], ISSUE_CHANGES).write.parquet(os.path.join(root, "issue_changes.parquet"))
    catalog = [("ki-a", "known_issues", None, "https://x/a", True, DAY0, 1, 99),
               ("ki-b", "known_issues", None, "https://x/b", True, DAY0, 100, 199)]
    spark.createDataFrame(catalog, WATCH_SOURCES).write.parquet(os.path.join(root, "watch_sources.parquet"))
    shard_a = [r[:9] for r in [issue(1, "Fixed"), issue(3)]]   # 1 changed, 2 gone, 3 new
    docs = [(1, "known_issues", "ki-a", "https://x/a", 200, encode(shard_a), DAY1),
            (2, "known_issues", "ki-b", "https://x/b", 500, None, DAY1),
            (2, "known_issues", "ki-b", "https://x/b", 500, None, DAY1)]   # landed twice
    spark.createDataFrame(docs, LANDED_DOCS).write.parquet(os.path.join(root, "landed_docs.parquet"))
    return root


@pytest.fixture()
def roadmap_root(spark):
    """Made-up tables: area X has two pages, one of which fails; area Y has one good page."""
    root = tempfile.mkdtemp(prefix="roadmap-run-")
    history = [("a", "Q1 2025", "X", DAY0), ("b", "Q1 2025", "X", DAY0),
               ("c", "Q1 2025", "Y", DAY0), ("d", "Q1 2025", "Y", DAY0)]
    spark.createDataFrame(history, ROADMAP_RAW).write.parquet(os.path.join(root, "roadmap_raw.parquet"))
    spark.createDataFrame([], ROADMAP_CHANGES).write.parquet(os.path.join(root, "roadmap_changes.parquet"))
    catalog = [("rm-x1", "roadmap", "X", "https://x/1", True, DAY0, None, None),
               ("rm-x2", "roadmap", "X", "https://x/2", True, DAY0, None, None),
               ("rm-y", "roadmap", "Y", "https://y", True, DAY0, None, None),
               ("rm-off", "roadmap", "Y", "https://y/off", False, DAY0, None, None)]
    spark.createDataFrame(catalog, WATCH_SOURCES).write.parquet(os.path.join(root, "watch_sources.parquet"))
    docs = [(1, "roadmap", "rm-x1", "https://x/1", 200, render([("a", "Q2 2025")]), DAY1),
            (2, "roadmap", "rm-x2", "https://x/2", 200, "<p>moved</p>", DAY1),
            (3, "roadmap", "rm-y", "https://y", 200, render([("c", "Q3 2025"), ("e", None)]), DAY1),
            (4, "roadmap", "rm-off", "https://y/off", 200, render([("z", "Q1 2030")]), DAY1)]
    spark.createDataFrame(docs, LANDED_DOCS).write.parquet(os.path.join(root, "landed_docs.parquet"))
    return root


def test_changes_stand_beside_the_row_they_replaced(spark, issues_root, tmp_path):
    """Made-up days: both sources land minutes apart, then one fails while both lists change."""
    for table in ("issues_raw", "issue_changes", "watch_sources"):
        spark.read.parquet(f"{issues_root}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    lists = [(0, "ki-a", [issue(1, "Fixed"), issue(2)]), (7, "ki-b", [issue(101, "Fixed"), issue(102)]),
             (24 * 60, "ki-a", [issue(1), issue(3)]), (24 * 60 + 7, "ki-b", None), (48 * 60, "ki-b", [issue(101)])]
    docs = [(i, "known_issues", source, "u", 200 if rows else 500, encode([r[:9] for r in rows]) if rows else None,
             DAY1 + dt.timedelta(minutes=minute)) for i, (minute, source, rows) in enumerate(lists)]
    spark.createDataFrame(docs, LANDED_DOCS).write.parquet(f"{tmp_path}/landed_docs.parquet")
    rows = alerts.daily_change_review(spark, str(tmp_path)).collect()
    got = [(r.change_date.day - DAY1.day, r.change, r.issue_id, r.status_new, r.status_old,
            r.fetch_timestamp_old and (r.fetch_timestamp_old - DAY1).total_seconds() / 60) for r in rows]
    stored = (DAY0 - DAY1).total_seconds() / 60
    assert got == [(2, "CHANGED", 101, "Active", "Fixed", 7.0),
                   (2, "DELETED", 102, "Active", "Active", 7.0),
                   (1, "NEW", 3, "Active", None, None), (1, "CHANGED", 1, "Active", "Fixed", 0.0),
                   (1, "DELETED", 2, "Active", "Active", 0.0),
                   (0, "CHANGED", 1, "Fixed", "Active", stored), (0, "CHANGED", 101, "Fixed", "Active", stored)]


def test_rejects_are_kept_once_with_the_time_their_source_returned(spark, issues_root, tmp_path):
    docs = spark.read.schema(LANDED_DOCS).parquet(f"{issues_root}/landed_docs.parquet")
    body = docs.where("doc_id = 1").first().body
    later = [(3, "known_issues", "ki-b", "u", 200, body + " <p>gateway error</p>", DAY1 + dt.timedelta(days=1)),
             (4, "known_issues", "ki-b", "u", 200, body, DAY1 + dt.timedelta(days=2))]
    root, store = f"{tmp_path}/in", f"{tmp_path}/rejects"
    docs.unionByName(spark.createDataFrame(later, LANDED_DOCS)).write.parquet(f"{root}/landed_docs.parquet")
    for _ in range(2):
        got = {r.doc_id: (r.reason, r.body, r.recovered_at) for r in landing.reject_store(spark, root, store).collect()}
        assert got == {2: ("http_status", None, later[1][6]), 3: ("unparsable", later[0][5], later[1][6])}
        assert spark.read.parquet(store).count() == 4
