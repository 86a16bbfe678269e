"""Incremental ingest of landed documents.

Landed documents are read as a file stream. Each new document gets one
verdict; the rows of accepted ones are appended to the matching history
table (roadmap rows or issue rows, each tagged with the document it came
from) and rejected bodies go to quarantine. Document ids are deduplicated in
the stream's state. Each micro-batch attempt writes into fresh folders and
is recorded last; readers take one recorded attempt per batch, so a restart
processes no document twice and skips none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from snaptrail.session import work_dir
from snaptrail.sinks import tables as sink
from snaptrail.sources import landed, packed
from snaptrail.sources.tables import ISSUES_RAW, LANDED_DOCS, read_table
from snaptrail.streaming.events import run_available, table_stream


MANIFEST = StructType([StructField("doc_id", LongType()), StructField("dataset", StringType()),
                       StructField("source_id", StringType()), StructField("accepted", BooleanType()),
                       StructField("n_rows", LongType()), StructField("reason", StringType()),
                       StructField("fetch_timestamp", TimestampType())])
ISSUE_ROWS = StructType([StructField("doc_id", LongType()), StructField("row_no", IntegerType()), *ISSUES_RAW.fields])


def ingest_batch(batch: DataFrame, batch_id: int, folder: str, catalog: DataFrame) -> None:
    """Verdicts, history rows and quarantine for one micro-batch of documents.

    Everything lands under a fresh ``attempt`` folder of this batch and the
    attempt is recorded last, so a batch replayed after a failure neither
    deletes nor doubles what an earlier attempt wrote.
    """
    spark = batch.sparkSession
    attempt = sink.new_version()

    def target(table: str) -> str:
        return f"{folder}/{table}/batch_id={batch_id}/attempt={attempt}"

    v = landed.verdicts(batch).persist()
    try:
        n_rows = (F.when(F.col("dataset") == landed.ROADMAP, F.size("rows"))
                  .otherwise(F.size(packed.packed_rows(F.col("payload")))))
        v.select("doc_id", "dataset", "source_id", "accepted",
                 F.when(F.col("accepted"), n_rows).cast("long").alias("n_rows"), "reason",
                 "fetch_timestamp") \
            .write.parquet(target("manifest"))
        v.where(~F.col("accepted")).select("doc_id", "dataset", "reason", "body").write.parquet(target("quarantine"))
        good = v.where("accepted")
        pages = good.where(F.col("dataset") == landed.ROADMAP)
        roadmap_rows = (pages.select("doc_id", "source_id", "fetch_timestamp", F.explode("rows").alias("cells"))
                        .join(catalog, "source_id", "left")
                        .select(F.get("cells", 0).alias("title"), F.get("cells", 1).alias("deadline"),
                                "area", "fetch_timestamp", "doc_id"))
        roadmap_rows.write.parquet(target("roadmap_rows"))
        payloads = good.where(F.col("dataset") == landed.KNOWN_ISSUES)
        issues = landed.issue_rows(landed.spread(landed.decoded(payloads), payloads))
        issues.withColumn("row_no", F.col("row_no").cast("int")).select(*ISSUE_ROWS.fieldNames()).write.parquet(target("issue_rows"))
        sink.commit_batch(spark, folder, batch_id, attempt)
    finally:
        v.unpersist()


def landed_docs_stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Verdict and extracted row count of every landed document, ingested
    incrementally from the landed-documents stream."""
    folder = folder or work_dir(spark, "landed-ingest")
    catalog = read_table(spark, root, "watch_sources").select("source_id", "area")
    stream = table_stream(spark, root, "landed_docs", LANDED_DOCS).dropDuplicates(["doc_id"])
    run_available(stream.writeStream.foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, batch_id, folder, catalog)), f"{folder}/checkpoint")
    manifest = sink.read_committed(spark, folder, "manifest", MANIFEST)
    return manifest.select("doc_id", "dataset", "source_id", "accepted", "n_rows")


def stored_issue_list(spark: SparkSession, folder: str) -> DataFrame:
    """The known issues as each source last listed them, from what the stream has stored under
    ``folder`` so far; it can be read while documents arrive.

    Per source the readable document with the greatest fetch time counts (of equals, the one
    with the greatest id), in whatever order they came. A failed fetch replaces nothing; a
    readable document without rows empties its source's part.
    """
    read = sink.read_committed(spark, folder, "manifest", MANIFEST) \
        .where(F.col("accepted") & (F.col("dataset") == landed.KNOWN_ISSUES))
    newest = read.groupBy("source_id").agg(F.max(F.struct("fetch_timestamp", "doc_id")).alias("last")) \
        .select("source_id", F.col("last.doc_id").alias("doc_id"))
    rows = sink.read_committed(spark, folder, "issue_rows", ISSUE_ROWS)
    return rows.join(newest, "doc_id").select("doc_id", "row_no", "source_id", *ISSUES_RAW.fieldNames())


def current_issue_list(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take in the documents that have landed since the last call and return the current list."""
    folder = folder or work_dir(spark, "issue-list")
    landed_docs_stream_ingest(spark, root, folder)
    return stored_issue_list(spark, folder)
