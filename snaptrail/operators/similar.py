"""The most similar rows of another set, by the words that both hold.

Every row of a group is compared with every row of the other side, since any
shared word may decide. Both sides are cut into blocks, and each pair of blocks
is one piece of work that returns the best matches only. So a task never holds
more than two blocks, however large a group is, and pairs are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, WIDE = 2048, 4096  # rows in a block, words compared at a time


def shared_words(old: pd.Series, new: pd.Series) -> np.ndarray:
    """How many words each row of ``old`` has in common with each row of ``new``."""
    words, _ = pd.factorize(np.concatenate([*old, *new]))
    row = np.repeat(np.arange(len(old) + len(new)), [*map(len, old), *map(len, new)])
    both = np.zeros((len(old), len(new)), np.float32)
    for start in range(0, int(words.max()) + 1, WIDE):
        here = (words >= start) & (words < start + WIDE)
        held = np.zeros((len(old) + len(new), min(WIDE, int(words.max()) + 1 - start)), np.float32)
        held[row[here], words[here] - start] = 1
        both += held[:len(old)] @ held[len(old):].T
    return both.astype(np.float64)


def most_similar(rows: DataFrame, keys: list[str], block: int = BLOCK) -> DataFrame:
    """``keys, old_title, new_title, similarity``: each removed row beside the added ones
    of the same ``keys`` that are most similar to it, ties included, none without a common word.

    ``rows`` has ``keys``, ``title``, its distinct ``words`` and whether it was ``added``
    or removed. Similarity is the share of the words of either that both have.
    """
    def best(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if old.empty or new.empty:
            return pd.DataFrame({c: [] for c in out.split(", ")})
        both = shared_words(old["words"], new["words"])
        similarity = both / (old["words"].map(len).to_numpy()[:, None] + new["words"].map(len).to_numpy() - both)
        i, j = np.nonzero((similarity == similarity.max(axis=1, keepdims=True)) & (both > 0))
        return pd.DataFrame({**{k: old[k].to_numpy()[i] for k in keys}, "old_title": old["title"].to_numpy()[i],
                             "new_title": new["title"].to_numpy()[j], "similarity": similarity[i, j]})

    out = ", ".join([*keys, "old_title", "new_title", "similarity"])
    rows = rows.where(F.size("words") > 0)
    blocks = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.ceil(F.count_if(~F.col("added")) / block).alias("n_old"), F.ceil(F.count_if("added") / block).alias("n_new")) \
        .where("n_old > 0 and n_new > 0")
    placed = rows.join(blocks, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])

    def side(which, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("title"), F.col(own)).alias(own)
        return placed.where(which).select(*[F.col(c).alias(c) for c in (*keys, "title", "words")], mine, F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)).groupBy(*keys, "n_old", "n_new")

    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys],
                        "old_title string", "new_title string", "similarity double"])
    found = side(~F.col("added"), "n_old", "n_new").cogroup(side(F.col("added"), "n_new", "n_old")).applyInPandas(best, schema)
    top = F.max("similarity").over(Window.partitionBy(*keys, "old_title"))
    return found.withColumn("_best", top).where("similarity = _best").drop("_best")
