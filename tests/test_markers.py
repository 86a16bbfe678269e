"""The marker folder watched as a stream. Rules and markers are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from snaptrail.operators.needles import matching
from snaptrail.streaming.markers import marker_folder_alerts

RULES = "rule_name string, needle string, subject_line string, headline string, enabled boolean"
COUNTS = "dataset string, change_date date, n_changes long"


def test_markers_of_the_stored_logs(spark, sf0001):
    rows = marker_folder_alerts(spark, sf0001).collect()
    rules = [r for r in spark.read.parquet(f"{sf0001}/alert_rules.parquet").collect() if r.enabled]
    want = {(f"Files/trigger_blobs/{name}/{r.change_date}", rule.rule_name)
            for name, table in (("known_issues", "issue_changes"), ("roadmap", "roadmap_changes"))
            for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select("change_date").distinct().collect()
            for rule in rules if rule.needle in f"Files/trigger_blobs/{name}/{r.change_date}"}
    assert sorted((r.marker, r.rule_name) for r in rows) == sorted(want)


def test_terms_found_in_texts_without_a_nested_loop(spark):
    texts, terms = ["", "a", "ab", "abcab", "Abc", None], ["", "a", "b", "ab", "bca", "abcabc", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    needles = spark.createDataFrame([(t,) for t in terms], "needle string")
    found = matching(rows, "text", needles, "needle")
    assert sorted(map(tuple, found.collect())) == sorted(
        (t, n) for t in texts for n in terms if t is not None and n is not None and n in t)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
