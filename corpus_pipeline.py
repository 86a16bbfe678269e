"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns their piece ids. Stages are written and
read again in between, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import mixing, ngram_join, perplexity, pieces, pii
from snaptrail.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that keep to the word rules and their language's perplexity band."""
    labels = spark.read.parquet(f"{root}/labels.parquet") if root else None
    verdicts = perplexity.judge(spark, docs, labels)
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; equal rows count once."""
    first = ngram_join.join(spark, docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).distinct()


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    masked = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    times = mixing.mix(docs).groupBy("doc_id").agg(F.max("epochs").cast("int").alias("_times")).where("_times > 0")
    repeated = docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    folder, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
