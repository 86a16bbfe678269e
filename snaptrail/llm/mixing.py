"""Mixing sources to target weights without replacement.

Every source gets a budget of words. As long as the budget covers the whole
source, all its documents are taken (a complete epoch); what is left of the
budget goes to documents chosen by Efraimidis-Spirakis sampling: each document
draws an exponential key divided by its quality weight, and the smallest keys
are taken until their words fill the rest.

A source may hold most of the corpus, so it is never sorted in one task. Its
words are first added up in fine slots of the key range; only the slot in which
the budget runs out is put in order row by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.llm.texts import map_texts
from snaptrail.session import work_dir

SLOTS = 1024
WEIGHTS = (3, 1, 2)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, weight``: each text's words and quality weight.

    The weight is 1 for ordinary prose and a half for texts whose words are
    mostly very short or very long; a null text has no words."""
    def make():
        def work(texts):
            sizes = np.array([len(t.split()) for t in texts], np.int64)
            width = np.array([*map(len, texts)]) / np.maximum(sizes, 1)
            return {"size": sizes, "weight": np.where((width < 3) | (width > 13), 0.5, 1.0)}
        return work
    return map_texts(docs, make, "size long, weight double", keep=("doc_id", "source"))


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order, NULL last, weigh 3, 1, 2 and so on. Together
    they get ``share`` of all words, each at most ``most`` times its own; what a
    capped source leaves is shared by weight among the others. A source is
    capped exactly if the level (words per weight) that the sources before it
    leave, in order of ``most * source_size / weight``, is above its own.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_rank") % len(WEIGHTS) + 1).cast("int"))
    top = F.lit(most) * F.col("source_size")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upwards = Window.orderBy("_full", "_rank")
    level = ranked.withColumn("_weight", weight).withColumn("_top", top) \
        .withColumn("_full", F.col("_top") / F.col("_weight")) \
        .withColumn("_before", F.sum("_top").over(upwards) - F.col("_top")) \
        .withColumn("_rest", F.sum("_weight").over(Window.orderBy(F.desc("_full"), F.desc("_rank")))) \
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(share)) \
        .withColumn("_level", (F.col("_all") - F.col("_before")) / F.col("_rest"))
    capped = F.col("_full") <= F.col("_level")
    shared = F.min(F.when(~capped, F.struct("_full", "_rank", "_level"))).over(everything)["_level"]
    return level.select("source", "source_size",
                        F.when(capped, F.col("_top")).otherwise(F.col("_weight") * shared).alias("target"))


def mix(docs: DataFrame, seed: int = 17, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id, size, source_size, target, epochs, taken``: how often the mix
    takes each document, and how many words that makes.

    Keys depend on ``doc_id`` and ``seed`` alone, so reruns agree. Documents
    without words are taken once per complete epoch and add nothing; the
    document in which a budget ends is taken if most of it fits.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "mix-sizes")
    sized(docs).write.parquet(path)  # texts are read once
    chance = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / (1 << 52)
    # exp(-key): uniform for weight 1, so that slots hold alike many documents
    keyed = spark.read.parquet(path).select(
        "doc_id", "source", "size", (1 - F.pow(chance, 1 / F.col("weight"))).alias("_key")) \
        .withColumn("_slot", (F.col("_key") * SLOTS).cast("int"))

    slots = keyed.groupBy("source", "_slot").agg(F.sum("size").alias("_words"))
    budget = targets(slots.groupBy("source").agg(F.sum("_words").alias("source_size")), share, most) \
        .withColumn("_full", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)) \
        .withColumn("_left", F.col("target") - F.col("_full") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("_slot")
    slots = slots.withColumn("_before", F.sum("_words").over(in_order) - F.col("_words")) \
        .withColumnRenamed("source", "_source")
    plan = slots.join(budget, F.col("_source").eqNullSafe(F.col("source"))) \
        .select("_source", F.col("_slot").alias("_at"), "source_size", "target", "_full", "_left", "_before", "_words")

    placed = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_at")))
    ends_here = (F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("_words") > F.col("_left"))
    row_order = Window.partitionBy("source", "_slot").orderBy("_key", "doc_id")
    last = placed.where(ends_here).withColumn("_until", F.col("_before") + F.sum("size").over(row_order)) \
        .withColumn("_more", F.col("_until") - F.col("size") / 2 <= F.col("_left"))
    whole = placed.where(~ends_here).withColumn("_until", F.lit(None).cast("long")) \
        .withColumn("_more", (F.col("_left") > 0) & (F.col("_before") + F.col("_words") <= F.col("_left")))
    epochs = F.col("_full") + F.col("_more").cast("long")
    return whole.unionByName(last).select(
        "doc_id", "size", "source_size", "target", epochs.alias("epochs"), (epochs * F.col("size")).alias("taken"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents under ``root``."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("epochs")
