"""Spelling variants against a plain comparison of all words. The texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np

from snaptrail.llm import spelling

SCHEMA = "lang string, doc_id long, text string, word string"


def plain_counts(rows):
    counts = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def plain_groups(counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def check(spark, rows):
    docs = spark.createDataFrame([("xx", i, t, "clash") for i, t in rows], SCHEMA)
    got = spelling.group(spark, spelling.count_words(spelling.words_of(docs))).collect()
    want = plain_groups(plain_counts(rows))
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    return want


def test_equals_comparing_all_words(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aabé"), rng.integers(6, 11))) for _ in range(500)]
    weight = 1 / np.arange(1, 501) ** 1.2
    rows = [(i, " ".join(rng.choice(words, 120, p=weight / weight.sum()))) for i in range(60)]
    rows += [(i, "lanterns " * 10 + "lanternz " * (i % 2) + "lanternzz " * (i in (70, 80))) for i in range(60, 110)]
    want = check(spark, rows)
    assert any(form and root != form for _, form, root, *_ in want)  # forms that lead further


def test_long_words_and_odd_rows(spark):
    rng = np.random.default_rng(6)
    long = "".join(rng.choice(list("abcdefgh"), 700))
    edits = [long, long[:20] + long[21:], long[:650] + "x" + long[651:], long + "a", "b" + long, long[:300] + "zz" + long[300:]]
    forty = "".join(rng.choice(list("abcdefgh"), 40))
    edits += [forty, forty[:39], forty[:20] + "q" + forty[21:], "q" + forty[1:], forty[:19] + forty[20:]]
    text = " ".join(edits) + " WORDING wording, Wording1wording ÀÉtendre ÀÉtendre ×÷×÷×÷×"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, "short words only"), (5, "aaaaaaa " * 40 + "aaaaaaaa " * 3)]
    check(spark, rows)


def test_nothing_to_group(spark):
    check(spark, [])
    check(spark, [(1, None), (2, "one letter less")])
