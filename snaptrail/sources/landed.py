"""Landed documents: dedupe, match to the catalog, gate, and extract rows.

A landed document is one fetch of one watched source. Before anything is
extracted it gets exactly one verdict, so that a failed fetch is rejected
with a reason instead of silently turning the source's rows into deletions.

Documents are deduplicated by hash-partitioning on ``doc_id`` once; every
later step (parsing, the per-document carry-forward window, the per-row
pivot) needs exactly that clustering, so the bodies move across the network
once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions import html
from snaptrail.functions.columns import materialize
from snaptrail.sources import packed

ROADMAP, KNOWN_ISSUES = "roadmap", "known_issues"
OK_STATUS = 200
BLANK = r"(?U)^\s*$"
BODY_PER_TASK = 4_000_000  # characters; a known-issues payload has about 30 for each cell it restores


def distinct_docs(landed: DataFrame) -> DataFrame:
    """One row per ``doc_id`` (repeated rows of a document are copies).

    Clustered by ``doc_id`` so that later per-document steps add no shuffle. The number of
    partitions is fixed: bodies are small beside the work of parsing them, so partitions
    merged by size would leave most cores idle.
    """
    partitions = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return landed.repartition(partitions, "doc_id").distinct()


def blank(body: Column) -> Column:
    return body.isNull() | body.rlike(BLANK)


# ------------------------------------------------------------------ HTML pages

def scan_sources(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each document beside every catalogued source with exactly its url."""
    return docs.join(catalog, "url")


def with_table(docs: DataFrame, index: int = 0) -> DataFrame:
    """Add ``has_table`` and ``rows`` (data rows of the ``index``-th visible
    table, the first by default), each page read once."""
    visible = materialize(docs, _visible=html.visible_html(F.col("body")))
    return materialize(visible, has_table=html.has_table(F.col("_visible")),
                       rows=html.data_rows(html.first_table(F.col("_visible"), index))).drop("_visible")


def page_problem(width: int = 2) -> Column:
    """Reason a page with ``has_table``/``rows`` cannot be read, else NULL."""
    return (F.when(~F.col("has_table"), "no_table")
            .when(F.exists("rows", lambda r: F.size(r) != width), "bad_columns"))


def table_rows(docs: DataFrame, index: int = 0) -> DataFrame:
    """``doc_id, row_no, cells`` for every data row of each page's first (or
    ``index``-th) visible table."""
    return (with_table(docs, index)
            .select("doc_id", F.posexplode("rows").alias("row_no", "cells"))
            .withColumn("row_no", F.col("row_no").cast("int")))


# ------------------------------------------------------------------ payloads

def with_payload(docs: DataFrame) -> DataFrame:
    """Add ``payload`` (NULL for a body of another shape) with its ``laid`` out rows, ``readable`` (the body is one JSON
    value under the lenient rules) and ``problem`` (why its rows cannot be restored, NULL when
    they can). Each body is parsed once; one that is no payload is read again for its syntax."""
    parsed = materialize(docs, _parsed=packed.parse_lenient(F.col("body")))
    payload = parsed.select(*docs.columns, packed.payload_in(F.col("_parsed"), F.col("body")).alias("payload"))
    syntax = packed.is_json(packed.without_trailing_commas(F.col("body")), packed.LENIENT)
    payload = materialize(payload, laid=packed.laid_out(F.col("payload")))
    return materialize(payload, readable=F.when(F.col("payload").isNotNull(), F.lit(True)).otherwise(syntax),
                       problem=packed.decode_problem(F.col("payload"), F.col("laid")))


def decoded(docs: DataFrame, when: Column | None = None) -> DataFrame:
    """``docs`` with what their payloads hold, as ``names`` of columns and sent ``cells``, in
    place of the parsed payloads. ``when`` says which ones can be decoded (all by default)."""
    when = F.lit(True) if when is None else when
    return docs.withColumns({
        "names": F.when(when, packed.column_names(F.col("payload"))),
        "cells": F.when(when, packed.sent_cells(F.col("payload"), F.col("laid")))}).drop("payload", "laid")


def spread(docs: DataFrame, bodies: DataFrame) -> DataFrame:
    """``docs`` clustered by ``doc_id`` for :func:`issue_rows`, over more tasks the larger
    their ``bodies`` are.

    The cells of a task are sorted together. Partitions merged by their compressed size would
    hold ten times as much once unpacked, and a fixed number of them would grow with the input.
    """
    size = bodies.agg(F.sum(F.length("body"))).first()[0] or 0
    return docs.repartition(size // BODY_PER_TASK + 1, "doc_id")


def issue_rows(docs: DataFrame, keep=("fetch_timestamp",)) -> DataFrame:
    """Typed issue rows of :func:`decoded` payloads, bound to history columns by the
    names the payload's descriptor gives its columns (by position in ``S``
    where a name does not resolve)."""
    # bind by the name the descriptor gives a column; a column whose name
    # is NULL takes the history column at its position in S, if no name binds it
    by_position = F.get(F.array(*[F.lit(t) for t in packed.ISSUE_COLUMN_NAMES.values()]), F.col("col_no"))
    name = F.get(F.col("names"), F.col("col_no"))["name"]
    taken = F.exists("names", lambda c: F.coalesce(packed.target_of(c["name"]) == by_position, F.lit(False)))
    target = F.when(name.isNotNull(), packed.target_of(name)).when(~taken, by_position)
    tagged = packed.restored_cells(docs, keep, ("text",), _target=target)

    def pick(name: str) -> Column:
        return F.max(F.when(F.col("_target") == name, F.col("text")))

    targets = list(packed.ISSUE_COLUMN_NAMES.values())
    wide = tagged.groupBy("doc_id", "row_no").agg(
        *[pick(t).alias(t) for t in targets], *[F.first(k).alias(k) for k in keep])
    types = {"issue_id": "bigint", "item_index": "bigint", "issue_published_date": "date",
             "fixed_date": "date"}
    return wide.select("doc_id", "row_no",
                       *[F.col(t).try_cast(types.get(t, "string")).alias(t) for t in targets],
                       *keep)


# ------------------------------------------------------------------ verdicts

def verdicts(docs: DataFrame) -> DataFrame:
    """One verdict per document: ``accepted`` and the first failing ``reason``.

    ``http_status``, ``empty_body``, then per dataset ``no_table`` /
    ``bad_columns`` (pages) or ``unparsable`` / ``undecodable`` (payloads).
    Keeps every input column, plus ``rows`` / ``payload`` for extraction.
    """
    is_page = F.col("dataset") == ROADMAP
    is_payload = F.col("dataset") == KNOWN_ISSUES
    pages = with_table(docs.where(is_page))
    payloads = with_payload(docs.where(is_payload))
    others = docs.where(~is_page & ~is_payload | F.col("dataset").isNull())
    first = (F.when(F.col("http_status").isNull() | (F.col("http_status") != OK_STATUS), "http_status")
             .when(blank(F.col("body")), "empty_body"))
    pages = pages.withColumn("reason", F.coalesce(first, page_problem()))
    payloads = payloads.withColumn("reason", F.coalesce(
        first, F.when(~F.col("readable"), "unparsable"),
        F.when(F.col("problem").isNotNull(), "undecodable")))
    others = others.withColumn("reason", first)
    out = pages.unionByName(payloads, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
    return out.withColumn("accepted", F.col("reason").isNull())
