"""The largest inner products against scoring every pair. The vectors are made up for the tests."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from snaptrail.llm import inner_products

SCHEMA = "score string, vec_id long, embedding array<double>, length int"


def plain(rows, k=5):
    whole = {i: [floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and isfinite(x) for x in v)}
    whole = {i: v for i, v in whole.items() if sum(x * x for x in v) < 2 ** 63}
    want = set()
    for q, v in whole.items():
        if q % 10 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole.items() if i != q)
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(found[:k])}
    return want


def check(spark, rows):
    table = spark.createDataFrame([("clash", i, v, 1) for i, v in rows], SCHEMA).repartition(3)
    got = inner_products.top_products(spark, table, F.col("vec_id") % 10 == 0).collect()
    want = plain(rows)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(inner_products, "BLOCK_BYTES", 1500)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 6))
    vectors = (base[rng.integers(0, 20, 600)] + rng.normal(size=(600, 6)) * 0.05) * rng.pareto(2, (600, 1))
    vectors[100:160] = vectors[100]  # copies, so that scores tie
    vectors[300:310] = 0
    check(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])


def test_pruning_by_coordinates_keeps_all_that_reach_the_floor():
    rng = np.random.default_rng(8)
    directions = rng.normal(size=(4000, 5))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    for cosine in (0.8, 0.95, 0.999):
        kept = inner_products.near_in_direction(directions[0], directions, cosine)
        assert set(np.flatnonzero(directions @ directions[0] >= cosine)) <= set(kept)
        assert len(kept) < 2000


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -2.0]), (10, None), (20, [1.0, None]), (30, [nan, 1.0]), (40, [inf, 0.0]), (50, []), (60, [0.0, 0.0]),
            (70, [3e6, -3e6]), (80, [1e300, 1.0]), (None, [1.0, 1.0]), (1, [-0.001, 0.0]), (2, [5.0, 1.0, 7.0]), (-10, [1.0, 1.0])]
    check(spark, rows)
    check(spark, [(0, [1.0]), (1, [2.0])])
    check(spark, [(0, [1.0])])
    check(spark, [])


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    table = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    got = inner_products.top_products(spark, table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain(rows) and len(got) == len(plain(rows))


def test_blocks_of_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BUCKET_BYTES", 4000)
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(300)], "vec_id long, embedding array<double>")
    got = inner_products.top_products(spark, table, F.col("vec_id") % 10 == 0)
    assert got.count() == 150
    got.collect()
    assert "SortMergeJoin [number" in got._jdf.queryExecution().executedPlan().toString()
