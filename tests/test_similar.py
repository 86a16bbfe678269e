"""The most similar titles against comparing every pair. The titles are made up for the tests."""

from __future__ import annotations

import numpy as np

from snaptrail.operators import similar


def test_blocks_find_what_comparing_every_pair_finds(spark, monkeypatch):
    monkeypatch.setattr(similar, "WIDE", 7)
    rng = np.random.default_rng(5)
    rows = [([None, "a", "b"][i % 3], f"t{i}", sorted({f"w{x}" for x in rng.integers(0, 30, rng.integers(0, 7))}), bool(i % 2))
            for i in range(300)]
    want = set()
    for area, title, words, added in rows:
        found = [(len({*words} & {*w}) / len({*words} | {*w}), t) for a, t, w, new in rows
                 if new and a == area and {*words} & {*w}] if not added else []
        want |= {(area, title, t, s) for s, t in found if s == max(found)[0]}
    table = spark.createDataFrame(rows, "area string, title string, words array<string>, added boolean")
    for block in (8, 2048):
        got = similar.most_similar(table, ["area"], block).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
