"""Checkpointed streams: a restart repeats nothing, late and redelivered events."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from snaptrail.sources.tables import ALERT_RULES, FILE_EVENTS
from snaptrail.streaming import events
from snaptrail.plans.landing import ingest_issue_payloads
from snaptrail.streaming.landed import current_issue_list, landed_docs_stream_ingest


def _event(eid, subject, api="CreateFile", etype="Storage.FileCreated", hours_late=0):
    t = dt.datetime(2024, 3, 2, 6, 0)
    return (eid, etype, subject, (api, 0, "b"), t, t + dt.timedelta(hours=hours_late, seconds=5))


@pytest.fixture()
def event_root(spark):
    """A table folder with a made-up event stream and alert rules."""
    root = tempfile.mkdtemp(prefix="events-")
    base = "/ws-1/store/Files/trigger_blobs"
    rows = [
        _event("e1", f"{base}/roadmap/2024-03-02"),
        _event("e1", f"{base}/roadmap/2024-03-02"),                     # redelivered
        _event("e2", f"{base}/known_issues/2024-03-02", hours_late=30),   # late
        _event("e3", f"{base}/roadmap_known/2024-03-02"),                 # both needles
        _event("e4", f"{base}/roadmap/2024-03-03", api="FlushWithClose"),
        _event("e5", "/ws-1/store/Files/Trigger_Blobs/roadmap/2024-03-02"),
        _event("e6", f"{base}/roadmap/2024-03-04", etype="Storage.FileDeleted"),
        ("e7", "Storage.FileCreated", f"{base}/roadmap/x", None, dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2)),
    ]
    spark.createDataFrame(rows, FILE_EVENTS).write.parquet(os.path.join(root, "file_events.parquet"))
    rules = [("roadmap_changed", "roadmap", "Roadmap", "Roadmap", True),
             ("issues", "known", "Issues", "Issues", True),
             ("off", "roadmap", "x", "x", False)]
    spark.createDataFrame(rules, ALERT_RULES).write.parquet(os.path.join(root, "alert_rules.parquet"))
    yield root
    shutil.rmtree(root, ignore_errors=True)


def test_marker_events_once_and_restart(spark, event_root):
    folder = tempfile.mkdtemp(prefix="markers-")
    first = sorted(r["event_id"] for r in events.created_marker_events(spark, event_root, folder).collect())
    assert first == ["e1", "e2", "e3"]
    again = sorted(r["event_id"] for r in events.created_marker_events(spark, event_root, folder).collect())
    assert again == first   # the restart found everything committed and emitted nothing twice
    row = events.created_marker_events(spark, event_root, folder).where("event_id = 'e2'").collect()[0]
    assert (row["dataset"], row["marker"]) == ("known_issues", "2024-03-02")


def test_alerts_route_every_matching_rule_once(spark, event_root):
    folder = tempfile.mkdtemp(prefix="outbox-")
    got = sorted((r["event_id"], r["rule_name"]) for r in events.marker_alert_stream(spark, event_root, folder).collect())
    assert got == [("e1", "roadmap_changed"), ("e2", "issues"), ("e3", "issues"), ("e3", "roadmap_changed")]
    again = sorted((r["event_id"], r["rule_name"]) for r in events.marker_alert_stream(spark, event_root, folder).collect())
    assert again == got


def test_new_files_arrive_as_new_batches(spark, event_root):
    folder = tempfile.mkdtemp(prefix="dedupe-")
    assert events.dedupe_event_stream(spark, event_root, folder).count() == 7
    # a later delivery lands as a new file: only its unseen event is added
    late = [_event("e1", "/ws-1/store/Files/trigger_blobs/roadmap/2024-03-02"),
            _event("e9", "/ws-2/store/Files/other")]
    spark.createDataFrame(late, FILE_EVENTS).write.parquet(os.path.join(event_root, "file_events.parquet"), mode="append")
    out = events.dedupe_event_stream(spark, event_root, folder)
    assert sorted(r["event_id"] for r in out.collect()) == ["e1", "e2", "e3", "e4", "e5", "e6", "e7", "e9"]


def test_activity_counts_and_late_report(spark, event_root):
    folder = tempfile.mkdtemp(prefix="activity-")
    counts = {(r["workspace"], r["api"]): r["n_events"] for r in events.file_activity_windows(spark, event_root, folder).collect()}
    assert counts[("ws-1", "CreateFile")] == 5 and counts[("ws-1", None)] == 1
    late = events.late_event_report(spark, event_root).collect()
    assert sum(r["n_events"] for r in late) == 7 and sum(r["n_late"] for r in late) == 1


def test_landed_stream_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landed-")
    first = sorted(tuple(r) for r in landed_docs_stream_ingest(spark, sf0001, folder).collect())
    again = sorted(tuple(r) for r in landed_docs_stream_ingest(spark, sf0001, folder).collect())
    assert first == again and len({r[0] for r in first}) == len(first)
    n_docs = spark.read.parquet(f"{sf0001}/landed_docs.parquet").select("doc_id").distinct().count()
    assert len(first) == n_docs
    accepted = [r for r in first if r[3]]
    assert accepted and all(r[4] is not None for r in accepted)


def test_current_list_holds_each_source_as_last_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="issue-list-")
    got = sorted(map(repr, current_issue_list(spark, sf0001, folder).drop("source_id").collect()))
    rows = ingest_issue_payloads(spark, sf0001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/landed_docs.parquet").drop("body").collect()}
    accepted = [r.doc_id for r in landed_docs_stream_ingest(spark, sf0001, folder).where("accepted and dataset = 'known_issues'").collect()]
    newest = {}
    for i in sorted(accepted, key=lambda i: (docs[i].fetch_timestamp, i)):
        newest[docs[i].source_id] = i
    want = sorted(repr(r) for r in rows if r.doc_id in newest.values())
    assert got == want and got
    assert sorted(map(repr, current_issue_list(spark, sf0001, folder).drop("source_id").collect())) == got  # restarted
