"""Jobs over landed documents: catalog matching, verdicts, extraction, ingest.

Landed documents are raw fetch results (an HTML page per roadmap source, a
packed JSON payload per known-issues shard). These jobs decide which fetches
can be trusted, extract their rows, and feed them to the histories. Jobs that
must leave tables behind write them under a fresh folder of the session's
shared checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaptrail.functions.html_grid import grid_rows
from snaptrail.session import work_dir
from snaptrail.sinks import tables as sink
from snaptrail.sources import landed, packed
from snaptrail.sources import tables
from snaptrail.sources.tables import ISSUES_RAW, LANDED_DOCS, ROADMAP_RAW, read_table

COLUMNS = list(ISSUES_RAW.fieldNames())


def _docs(spark, root) -> DataFrame:
    return landed.distinct_docs(read_table(spark, root, "landed_docs"))


def _fetches(spark, root, *columns) -> DataFrame:
    """``columns`` of every landed document, once per document; bodies stay where they are read."""
    return read_table(spark, root, "landed_docs").select("doc_id", *columns).distinct()


def _catalog(spark, root) -> DataFrame:
    return read_table(spark, root, "watch_sources")


def scan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each landed document beside the catalogued source with the same url
    (exact match); documents from uncatalogued urls are left out."""
    docs = _fetches(spark, root, "url", "http_status", "fetch_timestamp")
    cat = _catalog(spark, root).select("url", "source_id", "dataset", "area", "enabled")
    return landed.scan_sources(docs, cat).select("doc_id", "source_id", "dataset", "area", "enabled",
                                                 "http_status", "fetch_timestamp")


def url_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose source is unknown or whose url differs from the catalog's."""
    docs = _fetches(spark, root, "source_id", "url")
    cat = _catalog(spark, root).select(
        "source_id", F.col("url").alias("catalog_url"), F.lit(True).alias("_known"))
    joined = docs.join(cat, "source_id", "left")

    def loose(c):
        return F.regexp_replace(F.lower(c), "/$", "")

    kind = (F.when(F.col("_known").isNull(), "unknown_source")
            .when(F.col("url").eqNullSafe(F.col("catalog_url")), F.lit(None))
            .when(loose(F.col("url")) == loose(F.col("catalog_url")), "url_variant")
            .otherwise("url_differs"))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("doc_id", "source_id", "url", "catalog_url", "kind"))


def _judged(spark: SparkSession, docs: DataFrame, store: str | None) -> DataFrame:
    """``docs`` with their ``reason`` (NULL: accepted) and what was parsed, stored and read back.

    So each body is parsed once, however many results follow, and rejected documents are
    kept with their reason and whole body. ``store`` names the place; every run adds a
    ``run=`` folder there.
    """
    path = f"{store or work_dir(spark, 'judged')}/run={sink.new_version()}"
    docs.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).write.parquet(path)
    return spark.read.schema(docs.schema).parquet(path)


def _verdicts(spark, root) -> DataFrame:
    return landed.verdicts(_docs(spark, root))


def gate_sources(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per landed document, written as a manifest per run day."""
    manifest = _verdicts(spark, root).select("doc_id", "dataset", "source_id", "fetch_timestamp",
                                             "accepted", "reason")
    out = work_dir(spark, "manifest")
    manifest.withColumn("run_date", F.to_date("fetch_timestamp")) \
        .write.partitionBy("run_date").parquet(out)
    return spark.read.schema(manifest.schema).parquet(out).select(*manifest.columns)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents per UTC day, dataset and reason."""
    v = _verdicts(spark, root).where(~F.col("accepted"))
    return (v.groupBy(F.to_date("fetch_timestamp").alias("day"), "dataset", "reason")
            .agg(F.count(F.lit(1)).alias("n_docs")))


def source_health(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued source: fetches, successful fetches, and whether the
    latest fetch failed."""
    ok = (F.col("http_status") == landed.OK_STATUS) & ~landed.blank(F.col("body"))
    per_source = (_fetches(spark, root, "source_id", "fetch_timestamp", ok.alias("ok"))
                  .groupBy("source_id")
                  .agg(F.count(F.lit(1)).alias("n_fetches"),
                       F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
                       F.max("fetch_timestamp").alias("last_fetch"),
                       F.max(F.when(F.col("ok"), F.col("fetch_timestamp"))).alias("last_ok"),
                       (~F.max_by("ok", "fetch_timestamp")).alias("failing_now")))
    return (_catalog(spark, root).select("source_id", "dataset")
            .join(per_source, "source_id", "left")
            .fillna(0, ["n_fetches", "n_ok"])
            .select("source_id", "dataset", "n_fetches", "n_ok", "last_fetch", "last_ok", "failing_now"))


def source_outage_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per watched source, each run of consecutive failed fetches: when it
    started and ended, how many fetches failed, and when the source recovered
    (NULL while it is still failing).

    A window per source numbers its fetches; a source holds one row per
    fetch, so its partition grows with the days watched, not with the data.
    """
    ok = (F.col("http_status") == landed.OK_STATUS) & ~landed.blank(F.col("body"))
    fetches = _fetches(spark, root, "source_id", "dataset", "fetch_timestamp", ok.alias("ok"))
    w = Window.partitionBy("source_id").orderBy("fetch_timestamp", "doc_id")
    marked = (fetches.withColumn("_n", F.row_number().over(w))
              .withColumn("_ok_before", F.sum(F.col("ok").cast("int")).over(w)))
    failed = marked.where(~F.col("ok"))
    streaks = failed.groupBy("source_id", "dataset", "_ok_before").agg(
        F.min("fetch_timestamp").alias("failed_from"), F.max("fetch_timestamp").alias("failed_to"),
        F.count(F.lit(1)).alias("n_failed"), F.max("_n").alias("_last"))
    recover = marked.where("ok").select("source_id", F.col("_n").alias("_rec_n"),
                                        F.col("fetch_timestamp").alias("recovered_at"))
    joined = streaks.join(recover, (streaks["source_id"] == recover["source_id"])
                          & (recover["_rec_n"] == streaks["_last"] + 1), "left")
    return joined.select(streaks["source_id"], "dataset", "failed_from", "failed_to", "n_failed", "recovered_at")


def _pages(spark, root) -> DataFrame:
    d = _docs(spark, root)
    return d.where((F.col("dataset") == landed.ROADMAP) & (F.col("http_status") == landed.OK_STATUS)
                   & F.col("body").isNotNull())


def extract_html_table(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of the first visible table of every fetched roadmap page."""
    return landed.table_rows(_pages(spark, root))


def _roadmap_rows(pages: DataFrame) -> DataFrame:
    """The rows of pages that :func:`landed.with_table` read."""
    return (pages.select("doc_id", "source_id", "fetch_timestamp", F.posexplode("rows").alias("row_no", "cells"))
            .select("doc_id", F.col("row_no").cast("int").alias("row_no"),
                    F.get("cells", 0).alias("title"), F.get("cells", 1).alias("deadline"),
                    "source_id", "fetch_timestamp"))


def ingest_roadmap_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Roadmap rows from every readable page of a catalogued roadmap source; the other
    pages are kept with a reason in ``store``."""
    cat = _catalog(spark, root).where(F.col("dataset") == landed.ROADMAP).select("source_id", "area")
    docs = (_docs(spark, root).where(F.col("dataset") == landed.ROADMAP)
            .join(cat.select("source_id"), "source_id", "left_semi"))
    reason = (F.when(F.col("http_status") != landed.OK_STATUS, "http_status")
              .when(F.col("body").isNull(), "empty_body").otherwise(landed.page_problem()))
    pages = _judged(spark, landed.with_table(docs).withColumn("reason", reason), store)
    return (_roadmap_rows(pages.where("reason is null")).join(cat, "source_id")
            .select("doc_id", "row_no", "title", "deadline", "area", "fetch_timestamp"))


def conform_union(spark: SparkSession, root: str) -> DataFrame:
    """The roadmap history plus the rows of readable landed pages, stacked by
    column name under the declared schema; duplicates kept."""
    pages = landed.with_table(_pages(spark, root))
    rows = _roadmap_rows(pages.where(landed.page_problem().isNull()))
    cat = _catalog(spark, root).select("source_id", "area")
    extracted = rows.join(cat, "source_id", "left")
    return tables.conform_union([read_table(spark, root, "roadmap_raw"), extracted], ROADMAP_RAW)


def _spread(spark, root, docs: DataFrame) -> DataFrame:
    """Decoded payloads over as many tasks as restoring their cells takes."""
    return landed.spread(docs, read_table(spark, root, "landed_docs").where(F.col("dataset") == landed.KNOWN_ISSUES))


def _payloads(spark, root) -> DataFrame:
    d = _docs(spark, root).where((F.col("dataset") == landed.KNOWN_ISSUES) & F.col("body").isNotNull())
    return landed.with_payload(d)


def parse_lenient_json(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Which payload bodies are standard JSON, which parse only leniently, and
    which go to quarantine (kept whole in ``store``)."""
    read = _payloads(spark, root).select(
        "doc_id", "body", F.when(~F.col("readable"), "unparsable").alias("reason"),
        (F.col("readable") & packed.is_json(F.col("body"))).alias("strict"), F.col("readable").alias("lenient"),
        (~F.col("readable")).alias("quarantined"), F.size(packed.packed_rows(F.col("payload"))).cast("int").alias("n_rows"))
    return _judged(spark, read, store).select("doc_id", "strict", "lenient", "quarantined", "n_rows")


STRUCTURAL = ["no_columns", "bad_mask", "repeat_on_first_row", "missing_cells", "cell_count"]


def unpack_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every restored cell of every payload row, before dictionary lookup; payloads whose
    rows can't be restored are kept with a reason in ``store``."""
    p = _payloads(spark, root).withColumn("reason", F.when(~F.col("readable"), "unparsable").otherwise(
        F.when(F.col("problem").isin(*STRUCTURAL), F.col("problem"))))
    judged = _judged(spark, landed.decoded(p, F.col("reason").isNull()).select("doc_id", "body", "reason", "cells"), store)
    cells = packed.restored_cells(_spread(spark, root, judged.where("reason is null")))
    return cells.select("doc_id", "row_no", "col_no", "col_id", F.col("json").alias("cell"))


def expand_cells(spark: SparkSession, root: str) -> DataFrame:
    """Restored cells with dictionary indexes and epoch milliseconds expanded."""
    p = _payloads(spark, root).where(F.col("payload").isNotNull() & F.col("problem").isNull())
    return packed.restored_cells(_spread(spark, root, landed.decoded(p))).select("doc_id", "row_no", "col_no", F.col("text").alias("value"))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each packed column's name from the descriptor and its history column."""
    p = _payloads(spark, root).where(F.col("payload").isNotNull())
    cols = p.select("doc_id", F.posexplode(packed.column_names(F.col("payload"))).alias("col_no", "c"))
    return cols.select("doc_id", F.col("col_no").cast("int").alias("col_no"), F.col("c.col_id").alias("col_id"),
                       F.col("c.name").alias("name"), packed.target_of(F.col("c.name")).alias("target"))


def extract_html_spans_nested(spark: SparkSession, root: str) -> DataFrame:
    """Rectangular rows of each fetched roadmap page's first table, with merged
    cells spread over the rows and columns they cover and nested tables read
    as text of the cell that holds them."""
    # an id may be stored twice, so each stored page gets a number of its own
    pages = _pages(spark, root).select(F.struct("doc_id", F.monotonically_increasing_id()).alias("page"), "body")
    return grid_rows(pages).select("page.doc_id", "row_no", "cells")


def repair_json_bodies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed issue rows recovered from payloads that fail lenient parsing.

    Such bodies get one repair pass (inner double quotes escaped) and are then
    parsed and decoded like any payload. What still fails, such as a
    truncated body, is kept with its reason in ``store``: a partial list
    would look like deletions.
    """
    docs = _docs(spark, root).where((F.col("dataset") == landed.KNOWN_ISSUES)
                                    & (F.col("http_status") == landed.OK_STATUS) & F.col("body").isNotNull())
    broken = landed.with_payload(docs).where("not readable").select(*docs.columns)
    repaired = landed.with_payload(broken.withColumn("body", packed.escape_inner_quotes(F.col("body"))))
    still_bad = F.when(~F.col("readable"), "unparsable").when(F.col("problem").isNotNull(), "undecodable")
    judged = landed.decoded(repaired.withColumn("reason", still_bad), F.col("reason").isNull())
    rows = landed.issue_rows(_spread(spark, root, _judged(spark, judged, store).where("reason is null")))
    return rows.select("doc_id", F.col("row_no").cast("int").alias("row_no"), *COLUMNS)


def _payload_verdicts(spark, root) -> DataFrame:
    docs = landed.verdicts(_docs(spark, root).where(F.col("dataset") == landed.KNOWN_ISSUES))
    return landed.decoded(docs, F.col("accepted")).select("doc_id", "fetch_timestamp", "reason", "body", "names", "cells")


def ingest_issue_payloads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed issue rows of every readable payload; the rest is kept with a reason in ``store``."""
    rows = landed.issue_rows(_spread(spark, root, _judged(spark, _payload_verdicts(spark, root), store).where("reason is null")))
    return rows.select("doc_id", F.col("row_no").cast("int").alias("row_no"), *COLUMNS)


def reject_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every rejected document whole, with the reason and when its source could next be read.

    ``store`` holds one table of all documents judged so far, with the bodies of the
    rejected ones. A later call judges only documents that aren't in it yet.
    """
    store = store or work_dir(spark, "reject-store")
    columns = ["doc_id", "dataset", "source_id", "fetch_timestamp", "http_status", "reason", "body"]
    table = StructType([*[LANDED_DOCS[c] for c in columns if c != "reason"], StructField("reason", StringType())])
    known = sink.read_or_empty(spark, store, table).select("doc_id")
    judged = landed.verdicts(_docs(spark, root).join(known, "doc_id", "left_anti"))
    judged.withColumn("body", F.when(~F.col("accepted"), F.col("body"))).select(*columns).write.mode("append").parquet(store)
    stored = spark.read.schema(table).parquet(store)
    # fetches of a source, without bodies: a row per day watched
    later = Window.partitionBy("source_id").orderBy(F.unix_micros("fetch_timestamp")).rangeBetween(1, Window.unboundedFollowing)
    recovered = stored.select("doc_id", "reason", F.min(F.when(F.col("reason").isNull(), F.col("fetch_timestamp"))).over(later)
                              .alias("recovered_at")).where("reason is not null").drop("reason")
    return stored.where("reason is not null").join(recovered, "doc_id").select(*columns, "recovered_at")


def append_snapshot(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """The issues history after appending every accepted landed run.

    ``history_path`` names a live history, which is appended to in place.
    Without it a fresh history, partitioned by snapshot date, is started from
    the stored rows. A run that is already there is skipped either way.
    """
    path = history_path or work_dir(spark, "issues-history")
    if not history_path:
        sink.append_runs(spark, read_table(spark, root, "issues_raw"), path, ISSUES_RAW)
    decoded = work_dir(spark, "landed-issues")
    landed.issue_rows(_spread(spark, root, _payload_verdicts(spark, root).where("reason is null"))).write.parquet(decoded)
    sink.append_runs(spark, spark.read.parquet(decoded), path, ISSUES_RAW)
    return spark.read.schema(ISSUES_RAW).parquet(path).select(*COLUMNS)
