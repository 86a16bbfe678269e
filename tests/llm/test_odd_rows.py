"""Every operator over nulls, empty and very long texts, ties, repeated rows,
extra columns with clashing names, and empty tables. All texts are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaptrail.llm import (language, pieces, token_counts,
                           toxicity, vector_codes)

WORDS = "the old ship sailed north along a quiet coast while gulls followed its wake and the crew sang".split()
PROSE = " ".join(WORDS[(i * 7) % 18] + "s" * (i % 3) for i in range(80))
TEXTS = [PROSE, PROSE, PROSE + " again", "", None, " \t\n ", "one", "日本語のテキスト", "x" * 70_000,
         PROSE * 300, "▁ odd ́ marks \U0001f642", "1 2 3 4 5 6"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "id long, score string, kept string, size string, digest string, root string, n string")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], None if t is None else len(t), i, *"uvwxyz")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_language(spark, docs):
    return language.predict(docs, *language.train(docs))


def by_insult(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    rows = toxicity.labelled_words(docs, labels, 100).toArrow()
    model = toxicity.learn(rows["words"], rows["toxic"].to_numpy() == 1)
    return toxicity.score(docs, model)


def counted(spark, docs):
    return token_counts.count_tokens(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                     tempfile.mkdtemp(prefix="counts-"))


def test_stages_over_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd_docs, "")
        assert {r.doc_id for r in kept.select("doc_id").collect()} <= set(range(len(TEXTS)))
        if name != "sentencepiece":
            assert kept.columns == odd_docs.columns
        assert stage(spark, no_docs, "").count() == 0


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
            (6, None, 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1),
            (11, [], 1), (12, [1.0, 0.0, 0.0], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = vector_codes.link(spark, spark.createDataFrame(rows, schema)).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert got == {i: (0, i, True) for i in range(1, 13)} | {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    assert vector_codes.link(spark, spark.createDataFrame([], schema)).count() == 0
