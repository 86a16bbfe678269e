"""The prefix tree against one built in plain Python. The chat turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from snaptrail.llm import prefix_tree

SCHEMA = "depth string, conv_id long, turn long, role string, text string, path int"


def plain(turns):
    talks = {}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    members = {}
    for c, rows in talks.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(c)
    children = {v: [] for v in members}
    for v in members:
        if v:
            children[v[:-1]].append(v)

    def below(v):
        return 1 if not children[v] else sum(map(below, children[v]))

    def saved(v):
        own = (len(members[v]) - 1) * len(v[-1][1].encode()) if v else 0
        return own + sum(map(saved, children[v]))
    return {(min(cs), len(v), min(members[v[:-1]]) if v else None, len(cs), len(children[v]), below(v), saved(v),
             sha256(",".join(map(str, sorted(c for c in cs if len(talks[c]) == len(v)))).encode()).hexdigest())
            for v, cs in members.items()}


def check(spark, turns):
    table = spark.createDataFrame([("clash", *t, 1) for t in turns], SCHEMA).repartition(3)
    got = prefix_tree.tree(spark, prefix_tree.paths(table)).collect()
    want = plain(turns)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "AT_ONCE", 7)
    rng = np.random.default_rng(2)
    turns = []
    for c in range(400):
        path = [0] * 3 if c % 3 == 0 else rng.integers(0, 3, rng.integers(1, 6))  # a third are copies
        turns += [(c * 7 - 900, k, ["user", "assistant"][k % 2], "hé " * int(x) + "x") for k, x in enumerate(path)]
    check(spark, turns)


def test_odd_rows(spark):
    long = [(9, k, "user", f"turn {k}") for k in range(400)]
    twin = [(8, k, "user", f"turn {k}") for k in range(350)]
    check(spark, long + twin + [(1, None, None, None), (1, 0, "user", None), (1, 0, "assistant", ""), (None, 1, "user", "x"),
                                (2, 5, "user", "y" * 100_000), (2, 5, "user", "y" * 100_000), (3, None, "", "")])


def test_one_and_none(spark):
    check(spark, [(4, 1, "user", "alone")])
    check(spark, [])
