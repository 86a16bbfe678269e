"""Tables with merged cells or nested tables as rectangular rows.

A page is cut into tags and text. Running sums over its tags give each one's
table depth, row and cell, so nested tables need no balanced matching. Rows that
a ``rowspan`` ties together form a block, and only the cells of a block are
placed one after the other; most blocks are a single row.

Rules: the first ``<table>`` outside ``<script>``, ``<style>`` and comments is
read. A cell's text is all text inside it, nested tables included, with a blank
between nested cells, entities decoded, edges trimmed, empty as NULL.
``colspan=n`` repeats a cell across ``n`` columns, ``rowspan=m`` carries it into
the next ``m - 1`` rows and ``rowspan=0`` to the table's end. Where two cells
overlap, the one that starts in the lower row is read. Rows whose own cells are
all ``<th>`` are headers and left out; every row is padded with NULL to the
widest row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.html import EDGE_SPACE, REST, decode_entities, visible_html

PIECE = rf"(?s)</?[A-Za-z]{REST}|[^<]+|<"
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534  # browsers read larger values as these
APART = "\u0001"  # stands between nested cells until texts are joined
PLACED = "array<struct<row:int,last:int,col:int,next:int,th:boolean,text:string>>"


def _span(tag: Column, name: str, most: int) -> Column:
    digits = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*["']?\s*0*([0-9]+)""", 1)
    return F.when(digits == "", 1).when(F.length(digits) > 5, most).otherwise(F.least(digits.try_cast("int"), F.lit(most)))


def table_cells(pages: DataFrame) -> DataFrame:
    """``page, row, cell, th, wide, high, text`` of the first table of each ``body``."""
    order = Window.partitionBy("page").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind, depth = F.col("kind"), F.col("depth")
    pieces = pages.select("page", F.posexplode(F.regexp_extract_all(visible_html(F.col("body")), F.lit(PIECE), 0))
                          .alias("at", "piece")) \
        .withColumn("kind", F.lower(F.regexp_extract("piece", "^<(/?[A-Za-z][A-Za-z0-9]*)", 1))) \
        .withColumn("_sum", F.sum(F.when(kind == "table", 1).when(kind == "/table", -1).otherwise(0)).over(so_far)) \
        .withColumn("depth", F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(so_far)))  # stray ends count nothing
    first = pieces.withColumn("_tables", F.count(F.when((kind == "table") & (depth == 1), 1)).over(so_far)) \
        .where((F.col("_tables") == 1) & (depth > 0))
    starts = (depth == 1) & kind.isin("td", "th")
    ends = (depth == 1) & kind.isin("tr", "/tr", "/td", "/th")
    inside = first.withColumn("row", F.count(F.when((depth == 1) & (kind == "tr"), 1)).over(so_far).cast("int")) \
        .withColumn("cell", F.count(F.when(starts, 1)).over(so_far)) \
        .withColumn("_open", F.last(F.when(starts, True).when(ends, False), ignorenulls=True).over(so_far)) \
        .where("_open")
    text = F.when(starts, "").when(kind.isin("td", "th", "tr"), APART).when(kind == "", F.col("piece")).otherwise("")
    tag = F.min_by("piece", "at")
    cells = inside.groupBy("page", "row", "cell").agg(
        tag.alias("_tag"), F.array_sort(F.collect_list(F.struct("at", text.alias("text")))).alias("_texts"))
    joined = F.array_join(F.col("_texts.text"), "")
    plain = F.regexp_replace(F.regexp_replace(joined, rf"(?<=\s){APART}+", ""), f"{APART}+", " ")
    trimmed = F.regexp_replace(decode_entities(plain), EDGE_SPACE, "")
    high = _span(F.col("_tag"), "rowspan", MAX_ROWSPAN)
    return cells.select("page", "row", "cell", (F.lower(F.substring("_tag", 2, 2)) == "th").alias("th"),
                        F.greatest(_span(F.col("_tag"), "colspan", MAX_COLSPAN), F.lit(1)).alias("wide"),
                        F.when(high == 0, MAX_ROWSPAN).otherwise(high).alias("high"), trimmed.alias("text")) \
        .withColumn("text", F.when(F.col("text") != "", F.col("text")))


def _place(placed: Column, cell: Column) -> Column:
    """``placed`` with ``cell`` in the first column that no cell covers in its row."""
    beside = F.filter(placed, lambda p: p["last"] >= cell["row"])
    free = F.filter(F.concat(F.array(F.lit(0)), F.transform(beside, lambda p: p["next"])),
                    lambda c: ~F.exists(beside, lambda p: (p["col"] <= c) & (c < p["next"])))
    col = F.array_min(free)
    return F.concat(placed, F.array(F.struct(
        cell["row"].alias("row"), cell["last"].alias("last"), col.alias("col"),
        (col + cell["wide"]).alias("next"), cell["th"].alias("th"), cell["text"].alias("text"))).cast(PLACED))


def grid_rows(pages: DataFrame) -> DataFrame:
    """``page, row_no, cells``: rows of the first table of each ``page``'s ``body``,
    numbered from 0. A NULL body and one without a table have none."""
    page = Window.partitionBy("page")
    earlier = page.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = table_cells(pages).withColumn("last", F.least(F.col("row") + F.col("high") - 1, F.max("row").over(page))) \
        .groupBy("page", "row").agg(
            F.array_sort(F.collect_list(F.struct("cell", "row", "last", "wide", "th", "text"))).alias("cells"),
            F.max("last").alias("last")) \
        .withColumn("_new", F.coalesce(F.max("last").over(earlier) < F.col("row"), F.lit(True)).cast("int")) \
        .withColumn("block", F.sum("_new").over(page.orderBy("row")))
    blocks = rows.groupBy("page", "block").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("row", "cells"))), lambda r: r["cells"])).alias("cells"))
    slots = blocks.select("page", F.explode(F.aggregate("cells", F.array().cast(PLACED), _place)).alias("p")) \
        .select("page", "p.*").withColumn("at", F.explode(F.sequence("row", "last"))) \
        .select("page", F.col("at").alias("row"), F.struct((F.col("row") == F.col("at")).alias("own"), "th", "text").alias("c"),
                F.col("row").alias("start"), F.explode(F.sequence("col", F.col("next") - 1)).alias("col"))
    cells = slots.groupBy("page", "row", "col").agg(F.max_by("c", "start").alias("c"))
    full = cells.groupBy("page", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "c.text"))).alias("texts"), F.max("col").alias("_last"),
        F.bool_or(F.col("c.own") & ~F.col("c.th")).alias("_data"))
    return full.where("_data").withColumn("_last", F.max("_last").over(page)) \
        .select("page", (F.row_number().over(page.orderBy("row")) - 1).alias("row_no"),
                F.transform(F.sequence(F.lit(0), F.col("_last")), lambda c: F.try_element_at("texts", c)).alias("cells"))
