"""Operators against plain versions of what they compute, exact round trips, and
accuracy on texts held back from training. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import sys
import tempfile
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrail.llm import (language, masked_words, mixing, ngram_join, pieces, pii, token_counts,
                           toxicity, vector_codes)
from snaptrail.llm.groups import alike, components, count_links

NORTH = "sta ren vik ol mar en der by un tor ke".split()
SOUTH = "lo qui za ne pio ar ela co ti ua mi".split()


def prose(rng, n, syllables=NORTH):
    words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def roots_of(edges):
    """The smallest member of each row's component, by repeated merging."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def texts_of(alphabet, n, most, seed=4):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(alphabet), rng.integers(0, most))) for _ in range(n)]


def digits(text):
    return re.sub("[^0-9]", "", text)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and pii.passes_luhn(digits(t))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}


def test_personal_data_equals_patterns():
    automaton = pii.anchors()
    texts = (texts_of("0123456789.", 2000, 40) + texts_of("12..", 500, 30) + texts_of("0123456789 -+()", 4000, 60)
             + texts_of("ab1.@-é ", 3000, 40) + texts_of("012.+@a ", 3000, 40))
    seen = Counter()
    for text in texts:
        want = sorted((m.start(), list(BASE).index(kind), m.end()) for kind, (pattern, holds) in BASE.items()
                      for m in re.finditer(pattern, text) if holds(m[0]))
        found = [(s, list(BASE).index(k), e) for s, e, k in pii.spans(text, automaton) if k in BASE]
        assert found == want, text
        seen.update(k for _, k, _ in want)
    assert min(seen[k] for k in range(4)) > 20
    assert pii.spans("0" * 5000 + "1.2.3.4", automaton)[0][2] == "ip"


def test_redaction():
    text = "ask joe@site.org or https://me:secret@host/ about account 12-345678"
    assert pii.masked(text, pii.spans(text, pii.anchors())) == \
        "ask [email] or https://[login]@host/ about account [account]"


def test_account_numbers_after_cues_in_any_case():
    automaton = pii.anchors()
    for before, value in [  # made-up numbers
            ("Account number: ", "12345678"), ("Passport No. ", "12345678"), ("ACCOUNT ", "12345678"),
            ("iban ", "DE89 3704 0044 0532 0130 00"), ("ACCOUNT NUMBER IS ", "12-345678"), ("Iban: ", "NO93 8601 1117 947"),
            ("ssn no.", "123-45-6789")]:
        found = [x for x in pii.spans(before + value, automaton) if x[2] == "account"]
        assert found == [(len(before), len(before + value), "account")], before
    for text in ("the taliban 2001-2021", "my account. 12345678 people", "account12345678"):
        assert not [x for x in pii.spans(text, automaton) if x[2] == "account"], text


def test_targets_equal_repeated_sharing(spark):
    rng = np.random.default_rng(8)
    for n in (1, 2, 5, 9):
        size = {f"s{i}": int(x) for i, x in enumerate(10 ** rng.uniform(1, 5, n))}
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size))}
        want, rest, open_ = {}, 1.5 * sum(size.values()), set(size)
        while open_:
            level = rest / sum(weight[s] for s in open_)
            full = {s for s in open_ if weight[s] * level >= 2 * size[s]}
            want |= {s: 2.0 * size[s] if s in full else weight[s] * level for s in (full or open_)}
            rest -= sum(want[s] for s in full)
            open_ = open_ - full if full else set()
        rows = mixing.targets(spark.createDataFrame([*size.items()], "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, prose(rng, int(rng.integers(0, 40))), ["big", "big", "big", "mid", None][i % 5]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    assert (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 40).all()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(found.doc_id, found.taken))


def test_components(spark):
    rng = np.random.default_rng(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 400)] + [(7, 7)] \
        + [tuple(map(int, e)) for e in rng.integers(500, 900, (250, 2))]
    found = components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.id for r in found}) == len(found)
    assert {r.id: r.root for r in found} == roots_of([e for e in edges if e[0] != e[1]])


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = np.random.default_rng(12), []
    for _ in range(40):
        words = prose(rng, int(rng.integers(3, 200))).split()
        for _ in range(int(rng.integers(1, 7))):
            changed = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 5)):
                changed[at] = "other"
            texts.append(" ".join(changed))
    sets = [{*zip(*(t.split()[k:] for k in range(5)))} or {t} for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root, n = roots_of(links), Counter(x for pair in links for x in pair)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.join(spark, docs).collect()}
    assert found == {i: (root.get(i, i), n[i]) for i in range(len(texts))}


def test_repeated_rows_and_ids_of_near_duplicates(spark):
    rng = np.random.default_rng(21)
    words, other = prose(rng, 100).split(), prose(rng, 100)
    near = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in (10, 50, 90)]
    # the second document is given twice, and its id also names an unrelated text
    rows = [(1, near[0]), (2, near[1]), (2, near[1]), (3, near[2]), (2, other), (9, other)]
    found = ngram_join.join(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == \
        [(1, 1, 3), (2, 1, 3), (2, 1, 3), (2, 2, 1), (3, 1, 3), (9, 2, 1)]


def test_shared_boilerplate_ties_nothing(spark, monkeypatch):
    rng = np.random.default_rng(22)
    notice, compared = prose(rng, 120), []
    texts = [f"{notice} {prose(rng, 80)}" for _ in range(600)]
    texts.append(texts[7].replace(".", "", 1))
    monkeypatch.setattr(ngram_join, "count_links", lambda members, *rest: (
        compared.append(members.select("id").distinct().count()), count_links(members, *rest))[1])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    linked = ngram_join.join(spark, docs).where("n_links > 0").collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in linked} == {(7, 7, 1), (600, 7, 1)}
    assert compared[0] < 10


def test_ties_reach_everything_close_over_many_blocks(spark):
    rng = np.random.default_rng(23)
    sketches = np.repeat(rng.integers(0, 256, (5, 100), dtype=np.uint8), 60, axis=0)
    for row in sketches:
        row[rng.integers(0, 100, rng.integers(0, 12))] = rng.integers(0, 256)
    rows = [(1, i, bytearray(x.tobytes())) for i, x in enumerate(sketches)]
    members = spark.createDataFrame(rows, "bucket long, id long, sketch binary")
    close = [(a, b) for a, b in combinations(range(300), 2) if (sketches[a] != sketches[b]).mean() <= 0.2]
    for block in (16, 8192):
        ties = alike(members, ngram_join.unequal, 0.2, 0.05, block).collect()
        assert roots_of([(r.a, r.b) for r in ties]) == roots_of(close)


def test_near_copies_have_one_tie_each(spark):
    rng = np.random.default_rng(31)
    x = np.zeros((400, 100), np.uint8)
    for row in x:
        row[rng.choice(100, 8, replace=False)] = rng.integers(1, 256, 8)  # about 0.15 apart, none within 0.05
    members = spark.createDataFrame([(b, i, x[i].tobytes()) for b in range(3) for i in range(400)],
                                    "bucket long, id long, sketch binary")
    ties = alike(members, ngram_join.unequal, 0.2, 0.05).collect()
    assert len(ties) == 3 * 399 and {(r.a, r.b) for r in ties} == {(i, 0) for i in range(1, 400)}


def test_vectors_that_share_a_direction_form_no_group(spark):
    rng = np.random.default_rng(24)
    x = rng.normal(size=(1500, 64)) / 8 + 1.73 * np.eye(64)[0]  # mean cosine about 0.75, no link
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, embedding array<float>, space long")
    buckets = vector_codes.coded(docs.select("id", "space", "embedding"), *vector_codes.plan(1500, 0.93, 0.999)) \
        .select("id", "sketch", F.explode("buckets").alias("bucket"))
    ties = alike(buckets, vector_codes.angles, np.arccos(0.93) + vector_codes.ROUNDED, vector_codes.TWIN)
    assert ties.count() < 150


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(60, 32))
    x = (centres[rng.integers(0, 60, 600)] + rng.normal(size=(600, 32)) * 0.25).astype(np.float32)
    label = rng.integers(0, 2, 600)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    close = np.triu((unit @ unit.T >= 0.93) & (label[:, None] == label), 1)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(close))]
    root, n = roots_of(links), Counter(i for pair in links for i in pair)
    rows = [(i, x[i].tolist(), int(label[i])) for i in range(600)]
    found = vector_codes.link(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r.vec_id: (r.component_id, r.n_links) for r in found.collect()}
    want = {i: (root.get(i, i), n[i]) for i in range(600)}
    assert links and sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_pieces_equal_the_library_and_decode():
    rng = np.random.default_rng(14)
    texts = ["", " ", "a  b", "naïve 日本 🙂 \n\n tabs\t", "w" * 300] + texts_of("abcdeinrst  é日🙂\n.1", 300, 80) \
        + [prose(rng, 50, SOUTH) for _ in range(40)]
    # words of any length, also in a script without blanks
    texts += ["".join(rng.permutation(list("これは日本語の長い文章です。東京都は、" * 50))), "=" * 900, "ab" * 400, "    x" + "  " * 60]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    known = pieces.Pieces(pieces.default_model())
    for text, ids in zip(texts, pieces.encoder(known)([t.encode() for t in texts])):
        assert ids.tolist() == model.encode(text), text
        assert known.decode(ids).decode() == text


def test_token_counts_equal_the_library_and_are_kept(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "  ", "don't <|endoftext|>x", "a  b", "a b"] * 2 + texts_of("abc 1'é日.\n", 200, 50)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    cache, library = tempfile.mkdtemp(prefix="counts-"), Tokenizer.from_file(file)
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark, docs, file, cache).collect()} == want
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() < len(texts)


def test_language_of_held_back_texts(spark):
    rng = np.random.default_rng(15)
    rows = [(i, prose(rng, 30, (NORTH, SOUTH)[i % 2]), "ns"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs.where("doc_id >= 300"), *language.train(docs.where("doc_id < 300"))).collect()
    assert sum(r.lang_pred == "ns"[r.doc_id % 2] for r in found) >= 98


def test_toxicity_of_held_back_and_disguised_texts(spark):
    rng, insults = np.random.default_rng(16), ["grobnak", "flurzig", "wuxplat"]
    rows = [(i, prose(rng, 30) + (f" {insults[i // 4 % 3]} " if i % 4 == 0 else " ") + prose(rng, 20)) for i in range(800)]
    hidden = ["g-r-o-b-n-a-k", "f.l.u.r.z.i.g", "wuxxplat", "grob_nak"]
    rows += [(1000 + i, f"{prose(rng, 20)} {word} {prose(rng, 20)}") for i, word in enumerate(hidden)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    learned = toxicity.labelled_words(docs, labels, 1000).toArrow()
    model = toxicity.learn(learned["words"], learned["toxic"].to_numpy() == 1)
    found = {r.doc_id: r.predicted for r in toxicity.score(docs.where("doc_id >= 600"), model).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(600, 800)) >= 196
    assert all(found[1000 + i] for i in range(len(hidden)))


def test_masked_words_network(spark):
    network = masked_words.Network.fresh()
    around = np.repeat([[3], [masked_words.EDGE], [9], [1]], masked_words.BUCKETS, axis=1)
    p = np.exp(network.log_probability(around, np.arange(masked_words.BUCKETS)))
    assert p.sum() == pytest.approx(1, abs=1e-3)
    cycle = "one two three four five six seven eight nine ten".split()
    rng = np.random.default_rng(17)
    rows = [(i, " ".join(cycle * 40)) for i in range(60)] + [(99, " ".join(rng.permutation(cycle * 40)))]
    found = {r.doc_id: r.mean_log_likelihood for r in masked_words.score(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] > found[99]


def test_masked_words_normalise_all_classes_at_once():
    def calls(work, target):
        """Function calls, which must not grow with the number of classes among the targets."""
        n, around = [0], np.zeros((4, len(target)), int)
        before = sys.getprofile()
        sys.setprofile(lambda frame, event, value: n.__setitem__(0, n[0] + event.endswith("call")))
        try:
            work(around, target)
        finally:
            sys.setprofile(before)
        return n[0]

    network, seen = masked_words.Network.fresh(), masked_words.Network(np.zeros_like(masked_words.Network.fresh().flat))
    one, every = np.zeros(masked_words.BUCKETS, int), np.arange(masked_words.BUCKETS)
    for work in (network.log_probability, lambda around, target: network.step(around, target, seen, 0.1)):
        work(np.zeros((4, len(every)), int), every)
        assert calls(work, every) == calls(work, one)


def test_masked_words_step_follows_the_slope():
    rng = np.random.default_rng(18)
    flat = masked_words.Network.fresh().flat.astype(float)
    around, target = rng.integers(0, 40, (4, 300)), rng.integers(0, masked_words.BUCKETS, 300)
    network, seen = masked_words.Network(flat.copy()), masked_words.Network(np.zeros_like(flat))
    network.step(around, target, seen, 0.1)
    for at in [*rng.choice(np.flatnonzero(seen.flat), 200), *rng.choice(len(flat), 50)]:
        up, down = flat.copy(), flat.copy()
        up[at], down[at] = flat[at] + 1e-4, flat[at] - 1e-4
        slope = np.mean(masked_words.Network(down).log_probability(around, target)
                        - masked_words.Network(up).log_probability(around, target)) / 2e-4
        assert np.sqrt(seen.flat[at]) == pytest.approx(abs(slope), rel=1e-4, abs=1e-8)
        assert (flat[at] - network.flat[at]) * slope >= -1e-12


def test_masked_words_learn_every_place(spark):
    cycle = "one two three four five six seven eight".split()
    docs = spark.range(80).select(F.col("id").alias("doc_id"), F.lit(" ".join(cycle * 4000)).alias("text"))
    assert min(r.mean_log_likelihood for r in masked_words.score(spark, docs).collect()) > -1


def test_masked_words_tell_words_of_a_bucket_apart(spark):
    def bucket(word):
        return crc32(word.encode()) % masked_words.BUCKETS

    rare = next(w for w in map("w{}".format, range(100_000)) if bucket(w) == bucket("four"))
    text = "one two three four five six seven eight " * 40
    rows = [(i, text) for i in range(60)] + [(99, text.replace("four", rare))]
    found = {r.doc_id: r.log_likelihood for r in masked_words.score(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] - found[99] == pytest.approx(40 * np.log((60 * 40 + 1) / (40 + 1)), abs=0.1)
