"""Token counts with a cache of digests.

Counts are stored under a digest of the text and one of the tokenizer's file. A
run joins its documents to the stored counts, encodes each distinct text that
has none exactly once, and appends the new counts to the cache, so that copies
and later runs over the same texts cost a look-up.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrail.llm.texts import WordTable, all_words, map_texts, sums
from snaptrail.session import work_dir

CACHE = "tokenizer string, digest binary, n_tokens long"


def digest_of(text: Column) -> Column:
    """Digest of the normalised text: white space at the ends does not count,
    and runs of blanks are one blank."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), " {2,}", " ")), 256))


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer, loaded once per worker process and used by one thread,
    since Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def counter(definition: str):
    """Counts tokens of whole texts, without added special tokens.

    For tokenizers that drop white space: the tokens of a text are those of its
    words, so each distinct word is encoded once per task.
    """
    tokenizer = tokenizer_of(definition)

    def count(words: list[bytes]) -> np.ndarray:
        sizes = []
        for i in range(0, len(words), 1000):  # encodings are large next to their words
            part = [w.decode("utf-8", "replace") for w in words[i:i + 1000]]
            sizes += map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))
        return np.array(sizes, np.int32)

    table = WordTable(count)

    def work(texts: list[bytes]) -> dict:
        words, starts = all_words(texts)
        if not words:
            return {"n_tokens": [0] * len(texts)}
        at = table.look_up(words)
        return {"n_tokens": sums(table.rows[at], starts).astype(np.int64)}
    return work


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, cache: str,
                 limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer`` is a file of the tokenizers library that drops white space,
    ``cache`` the folder of stored counts; missing counts are appended to it.
    A null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    # an empty part makes the folder readable before anything is cached
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    known = docs.select("doc_id", "text", digest_of(F.col("text")).alias("digest"))
    misses = known.join(stored, "digest", "left_anti").dropDuplicates(["digest"])
    shared = spark.sparkContext.broadcast(definition)
    new = map_texts(misses, lambda: counter(shared.value), "n_tokens long", keep=("digest",))
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    counts = stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same
    sizes = known.select("doc_id", "digest", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of every document under ``root``; without ``cache``, a run
    starts with an empty one in the shared work folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark, spark.read.parquet(f"{root}/documents.parquet"), tokenizer,
                        cache or work_dir(spark, "token-cache"))
