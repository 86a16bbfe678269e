"""Operator entry points: name-bound unions, nth table, change signal, range lookup."""

from __future__ import annotations

import datetime as dt

from snaptrail.operators.ranges import range_lookup
from snaptrail.sources import landed
from snaptrail.sources.tables import LANDED_DOCS, ROADMAP_RAW, conform_union


def test_conform_union_binds_by_name_and_casts(spark):
    a = spark.createDataFrame([("t", "Q1 2025", "x", dt.datetime(2024, 3, 1))], ROADMAP_RAW)
    # same columns in another order, the timestamp as text, one column missing
    b = spark.createDataFrame([("y", "2024-03-02 06:00:00", "u")], "area string, fetch_timestamp string, title string")
    out = conform_union([a, b, a], ROADMAP_RAW)
    assert out.schema == ROADMAP_RAW
    rows = sorted((r["title"], r["deadline"], r["area"]) for r in out.collect())
    assert rows == [("t", "Q1 2025", "x"), ("t", "Q1 2025", "x"), ("u", None, "y")]


def test_second_visible_table(spark):
    body = ("<!-- <table><tr><td>old</td></tr></table> --><table><tr><td>a</td><td>b</td></tr></table>"
            "<table><tr><td>c</td><td>d</td></tr></table>")
    docs = spark.createDataFrame([(1, "roadmap", "s", "u", 200, body, dt.datetime(2024, 4, 15))], LANDED_DOCS)
    assert [r["cells"] for r in landed.table_rows(docs, index=1).collect()] == [["c", "d"]]
    assert landed.table_rows(docs, index=2).count() == 0


def test_range_lookup_matches_between(spark):
    ranges = spark.createDataFrame([("a", 1, 99), ("b", 100, 10_000_000)], "grp string, lo bigint, hi bigint")
    rows = spark.createDataFrame([(0,), (1,), (99,), (100,), (5_000_000,), (10_000_001,), (None,)], "id bigint")
    got = sorted((r["id"] if r["id"] is not None else -1, r["grp"]) for r in
                 range_lookup(rows, "id", ranges, "lo", "hi", ["grp"]).collect())
    assert got == [(-1, None), (0, None), (1, "a"), (99, "a"), (100, "b"), (5_000_000, "b"), (10_000_001, None)]


def test_skew_join_equals_plain_join(spark):
    from snaptrail.operators.skew import skew_join
    # key 7 holds most rows on both sides, the case the salting is for
    left = spark.createDataFrame([(7, i) for i in range(300)] + [(k, k) for k in range(20)] + [(None, 1)],
                                 "k bigint, v bigint")
    right = spark.createDataFrame([(7, f"r{i}") for i in range(5)] + [(3, "x"), (99, "y")], "k bigint, w string")
    for how in ("left_semi", "left_anti", "inner", "left"):
        plain = sorted(map(repr, left.join(right, ["k"], how).collect()))
        salted = sorted(map(repr, skew_join(left, right, ["k"], how, share=0.1, salts=8).collect()))
        assert salted == plain, how
