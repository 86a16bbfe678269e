"""Reading the first table of a page: plain tables, odd pages, merged cells, round trip."""

from __future__ import annotations

import datetime as dt
import html as py_html

from pyspark.sql import functions as F

from snaptrail.functions.html_grid import grid_rows
from snaptrail.sources import landed
from snaptrail.sources.tables import LANDED_DOCS, ROADMAP_RAW

EXAMPLE = """<script>var t="<table><tr><td>decoy</td></tr></table>";</script>
<table><thead><tr><th>Feature</th><th>Timeline</th></tr></thead>
<tr><td><a href="#a">Search &amp; filter</a></td><td> Q1 2025 </td></tr>
<tr><td>Export</td><td></td></tr></table>
<table><tr><td>second table</td><td>ignored</td></tr></table>"""


def pages(spark, bodies, status=200):
    rows = [(i, "roadmap", f"rm-{i}", "u", status, b, dt.datetime(2024, 4, 15, 6)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_DOCS)


def test_example_table(spark):
    rows = landed.table_rows(pages(spark, [EXAMPLE])).orderBy("row_no").collect()
    assert [tuple(r["cells"]) for r in rows] == [("Search & filter", "Q1 2025"), ("Export", None)]


def test_entities_and_spaces(spark):
    body = ("<table><tr><td>&lt;b&gt; &#937;&#x3A9; &amp;lt; &quot;q&quot;</td>"
            "<td>&nbsp;x\ty&nbsp;</td></tr></table>")
    cells = landed.table_rows(pages(spark, [body])).collect()[0]["cells"]
    assert cells == ["<b> ΩΩ &lt; \"q\"", "x\ty"]


def test_verdicts_for_odd_pages(spark):
    bodies = [
        "<p>no table here</p>",
        "<!-- <table><tr><td>a</td><td>b</td></tr></table> --><p>only a comment</p>",
        "<table><tr><td>a</td><td>b</td><td>c</td></tr></table>",
        "<table><thead><tr><th>Feature</th><th>Timeline</th></tr></thead><tbody></tbody></table>",
        "   ",
        EXAMPLE,
    ]
    got = {r["doc_id"]: r["reason"] for r in landed.verdicts(pages(spark, bodies)).collect()}
    assert got == {0: "no_table", 1: "no_table", 2: "bad_columns", 3: None, 4: "empty_body", 5: None}
    failed = landed.verdicts(pages(spark, [EXAMPLE], status=500)).collect()[0]
    assert failed["reason"] == "http_status" and not failed["accepted"]


def test_merged_and_nested_cells(spark):
    # made-up pages with merged cells, a nested table, stray and missing end tags
    page = """<table><tr><th>Feature</th><th>Timeline</th><th>Note</th></tr>
    <tr><td rowspan="2">Search</td><td>Q1 2025</td><td>a</td></tr>
    <tr><td colspan="2">TBD</td></tr>
    <tr><td>Export<table><tr><td>inner</td></tr></table></td><td></td></tr></table>"""
    stray = "</table><table><tr><td>a<td colspan=2>b<tr><td>c</td> between </tr></table>"
    down = """<table><tr><td rowspan="0">all</td><td>1</td></tr><tr></tr><tr><th>2</th><td>3</td></tr>
    <tr><td rowspan=2>4</td><td>5</td></tr><tr><td>6</td></tr></table>"""
    want = {
        page: [["Search", "Q1 2025", "a"], ["Search", "TBD", "TBD"], ["Export inner", None, None]],
        EXAMPLE: [["Search & filter", "Q1 2025"], ["Export", None]],
        stray: [["a", "b", "b"], ["c", None, None]],
        down: [["all", "1", None], ["all", "2", "3"], ["all", "4", "5"], ["all", "4", "6"]],
        "<p>none</p>": [], "": [], "<table>": [], None: [],
    }
    bodies = spark.createDataFrame([*enumerate(want)], "page int, body string")
    found = {i: [] for i in range(len(want))}
    for r in grid_rows(bodies).orderBy("page", "row_no").collect():
        assert r.row_no == len(found[r.page])
        found[r.page].append(r.cells)
    assert [*found.values()] == [*want.values()]


def render(rows) -> str:
    body = "".join(
        f"<tr><td><a href='#x'>{py_html.escape(t or '')}</a></td><td> {py_html.escape(d or '')} </td></tr>\n"
        for t, d in rows)
    return ("<html><script>var t='<table><tr><td>decoy</td></tr></table>';</script><article>"
            f"<table class='plan'><thead><tr><th>Feature</th><th>Timeline</th></tr></thead><tbody>{body}"
            "</tbody></table><table><tr><td>Legend</td><td>x</td></tr></table></article></html>")


def test_round_trip_of_roadmap_rows(spark, sf0001):
    hist = spark.read.schema(ROADMAP_RAW).parquet(f"{sf0001}/roadmap_raw.parquet")
    last = hist.agg(F.max("fetch_timestamp")).collect()[0][0]
    rows = [(r["title"], r["deadline"]) for r in
            hist.where(F.col("fetch_timestamp") == last).orderBy("area", "title").collect()]
    assert rows
    got = landed.table_rows(pages(spark, [render(rows)])).orderBy("row_no").collect()
    expect = [tuple((v.strip() or None) if v is not None else None for v in r) for r in rows]
    assert [tuple(g["cells"]) for g in got] == expect


def test_conform_union_adds_rows_of_readable_pages(spark, sf001):
    from snaptrail.plans import landing
    from snaptrail.sources.tables import read_table

    out = landing.conform_union(spark, sf001)
    assert out.schema == ROADMAP_RAW
    history = read_table(spark, sf001, "roadmap_raw").count()
    pages = landing.ingest_roadmap_pages(spark, sf001).count()
    assert out.count() == history + pages


def test_character_references_read_as_in_browsers(spark):
    # made-up texts: named, zero-padded, unclosed, impossible and doubly written references
    texts = ["it&rsquo;s 5&ndash;6 caf&eacute;", "&#0000000065;&#x000041;", "&#1114112; &#0; &#xD800;", "&#150;",
             "a &lt b &copy 2", "x &lt; y","&amp;lt; &#38;lt; &lt;", "&unknown; & x", "&#99999999999999;", "AT&T R&D"]
    body = "<table>" + "".join(f'<tr><td title="a > b">{t}</td></tr>' for t in texts) + "</table>"
    cells = [r["cells"][0] for r in landed.table_rows(pages(spark, [body])).orderBy("row_no").collect()]
    assert cells == [py_html.unescape(t) for t in texts]
