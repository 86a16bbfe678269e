"""Packed payloads: the worked example, damaged bodies, and a round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snaptrail.plans import landing
from snaptrail.sources import landed, packed
from snaptrail.sources.tables import ISSUES_RAW, LANDED_DOCS

# A hand-written payload (made up for the test) in the packed shape.
EXAMPLE = """{"results": [{"result": {"data": {
  "descriptor": {"Select": [
    {"Kind": 2, "Value": "M0", "Name": "Min(Items.Status)"},
    {"Kind": 2, "Value": "M1", "Name": "Min(Items.Fixed Date)"},
    {"Kind": 1, "Value": "G0", "Name": "Items.Id", "GroupKeys": [{"Source": {"Property": "Issue ID"}}]}]},
  "dsr": {"DS": [{
    "ValueDicts": {"D0": ["Active", "Fixed"]},
    "PH": [{"DM0": [
      {"S": [{"N": "G0"}, {"N": "M0", "DN": "D0"}, {"N": "M1", "T": 7}], "C": [1, 1, 1709251200000]},
      {"C": [2], "R": 6},
      {"C": [3, 0], "Ø": 4},
      {"C": [4, "1"], "R": 4},
      {"C": [5], "R": 2, "Ø": 6}]}]}]}}}}]}"""


def docs(spark, bodies):
    rows = [(i, "known_issues", "ki-1", "u", 200, b, dt.datetime(2024, 4, 15, 6)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_DOCS)


def test_worked_example(spark):
    d = landed.with_payload(docs(spark, [EXAMPLE]))
    cells = packed.restored_cells(landed.decoded(d)).orderBy("row_no", "col_no").collect()
    table = {}
    for c in cells:
        table.setdefault(c["row_no"], []).append(c["text"])
    assert table == {0: ["1", "Fixed", "2024-03-01 00:00:00"], 1: ["2", "Fixed", "2024-03-01 00:00:00"],
                     2: ["3", "Active", None], 3: ["4", "1", None], 4: ["5", "1", None]}
    raw = {(c["row_no"], c["col_no"]): c["json"] for c in cells}
    assert raw[(3, 1)] == '"1"' and raw[(0, 1)] == "1" and raw[(2, 2)] is None
    names = d.select(F.inline(packed.column_names(F.col("payload")))).collect()
    assert [(n["col_id"], n["name"]) for n in names] == [("G0", "Issue ID"), ("M0", "Status"), ("M1", "Fixed Date")]


# Made-up bodies: whether standard JSON, and whether the lenient rules, can read them.
BODIES = [
    ('{"C":[1,"x"]}', True, True),
    ("{'C':[1,'x']}", False, True),
    ('{"C":["a\nb"]}', False, True),
    ("{C:[1]}", False, True),
    ('{"C":[1,2,]}', False, True),
    ('{"C":"a, ]","D":[1,]}', False, True),
    ('{"C":[1,2', False, False),
    ('{"C":["a "b" c"]}', False, False),
    ('{"results":[]} <html>gateway error</html>', False, False),
    ('{"results":[]}{"results":[]}', False, False),
    ('{"results":[]},{"results":[]}', False, False),
    ('{"results":[]},', False, False),
    ('{"results":[]}],"x":[2', False, False),
    ('{"results":[]}]} <p>', False, False),
    ('{"results":NaN}', False, False),
    ("[1]", True, True),
    ("['1']", False, True),
    ('{"results":"x"}', True, True),
    (" 7 ", True, True),
]


def test_strict_and_lenient(spark, tmp_path):
    """Only the syntax of the whole body decides whether it can be read."""
    docs(spark, [body for body, *_ in BODIES]).write.parquet(f"{tmp_path}/landed_docs.parquet")
    got = {r.doc_id: r for r in landing.parse_lenient_json(spark, str(tmp_path)).collect()}
    reasons = {r.doc_id: r.reason for r in landing.gate_sources(spark, str(tmp_path)).collect()}
    for i, (body, strict, lenient) in enumerate(BODIES):
        assert (got[i].strict, got[i].lenient, got[i].quarantined, got[i].n_rows) == (strict, lenient, not lenient, None), body
        assert reasons[i] == ("undecodable" if lenient else "unparsable"), body


def test_trailing_comma_inside_a_string_is_kept(spark):
    d = docs(spark, ['{"results":[{"result":{"data":{"descriptor":{"Select":[{"Kind":2,"Value":"a, ]","Name":"x",}]}}}}]}'])
    p = landed.with_payload(d).select("payload.results").collect()[0][0]
    assert p[0]["result"]["data"]["descriptor"]["Select"][0]["Value"] == "a, ]"


def test_inner_quotes_are_repaired(spark):
    # made-up damaged body: an unescaped quote pair inside a title
    broken = EXAMPLE.replace('"Min(Items.Status)"', '"Min(Items.Status "x" y)"')
    d = docs(spark, [broken])
    assert landed.with_payload(d).collect()[0]["payload"] is None
    fixed = landed.with_payload(d.withColumn("body", packed.escape_inner_quotes(F.col("body")))).collect()[0]
    assert fixed["payload"] is not None and fixed["problem"] is None


@pytest.mark.parametrize("edit,problem", [
    (lambda b: b.replace('"C": [1, 1, 1709251200000]}', '"C": [1, 1, 1709251200000], "R": 1}'), "repeat_on_first_row"),
    (lambda b: b.replace('{"C": [2], "R": 6}', '{"R": 6}'), "missing_cells"),
    (lambda b: b.replace('{"C": [2], "R": 6}', '{"C": [2, 3], "R": 6}'), "cell_count"),
    (lambda b: b.replace('{"C": [3, 0], "Ø": 4}', '{"C": [3, 5], "Ø": 4}'), "bad_dictionary_index"),
])
def test_payload_problems(spark, edit, problem):
    d = landed.verdicts(docs(spark, [edit(EXAMPLE)])).collect()[0]
    assert d["problem"] == problem and d["reason"] == "undecodable" and not d["accepted"]


COLUMN_NAMES = ["Issue ID", "Issue Publish Date", "Status", "Fixed Date", "Title_", "Description",
                "URL", "ProductName", "Item Index"]
DATE_COLS = {1, 3}
DICT_COLS = {2: "D0", 7: "D1"}


def _millis(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def encode(rows) -> str:
    """Pack issue rows the way the service does: dictionaries, repeats, nulls."""
    dicts = {name: sorted({r[i] for r in rows if r[i] is not None}) for i, name in DICT_COLS.items()}
    select = [{"Kind": 1, "Value": "G0", "Name": "T.Issue ID", "GroupKeys": [{"Source": {"Property": "Issue ID"}}]}]
    select += [{"Kind": 2, "Value": f"M{i}", "Name": f"Min(T.{n})"} for i, n in enumerate(COLUMN_NAMES[1:])]
    spec = [{"N": "G0"}] + [{"N": f"M{i}"} for i in range(8)]
    for i in DATE_COLS:
        spec[i]["T"] = 7
    for i, name in DICT_COLS.items():
        spec[i]["DN"] = name
    out, prev = [], None
    for k, r in enumerate(rows):
        rep = nul = 0
        cells = []
        for i, v in enumerate(r):
            if prev is not None and v == prev[i]:
                rep |= 1 << i
            elif v is None:
                nul |= 1 << i
            elif i in DATE_COLS:
                cells.append(_millis(v))
            elif i in DICT_COLS:
                cells.append(dicts[DICT_COLS[i]].index(v))
            else:
                cells.append(v)
        row = {"C": cells}
        if rep:
            row["R"] = rep
        if nul:
            row["Ø"] = nul
        if k == 0:
            row["S"] = spec
        out.append(row)
        prev = r
    body = {"results": [{"result": {"data": {"descriptor": {"Select": select},
                                             "dsr": {"DS": [{"ValueDicts": dicts, "PH": [{"DM0": out}]}]}}}}]}
    return json.dumps(body, ensure_ascii=False)


def test_round_trip_of_a_snapshot(spark, sf0001):
    hist = spark.read.schema(ISSUES_RAW).parquet(f"{sf0001}/issues_raw.parquet")
    last = hist.agg(F.max("fetch_timestamp")).collect()[0][0]
    rows = [tuple(r)[:9] for r in hist.where(F.col("fetch_timestamp") == last).orderBy("item_index").collect()]
    assert rows
    got = landed.issue_rows(landed.decoded(landed.with_payload(docs(spark, [encode(rows)])))).orderBy("row_no").collect()
    cols = ISSUES_RAW.fieldNames()[:9]
    assert [tuple(g[c] for c in cols) for g in got] == rows


def test_columns_without_names_bind_by_position(spark, sf0001):
    hist = spark.read.schema(ISSUES_RAW).parquet(f"{sf0001}/issues_raw.parquet")
    last = hist.agg(F.max("fetch_timestamp")).collect()[0][0]
    rows = [tuple(r)[:9] for r in hist.where(F.col("fetch_timestamp") == last).orderBy("item_index").limit(20).collect()]
    body = json.loads(encode(rows))
    body["results"][0]["result"]["data"]["descriptor"] = {"Select": []}   # names cannot resolve
    got = landed.issue_rows(landed.decoded(landed.with_payload(docs(spark, [json.dumps(body)])))).orderBy("row_no").collect()
    cols = ISSUES_RAW.fieldNames()[:9]
    assert [tuple(g[c] for c in cols) for g in got] == rows


def test_strict_json_is_a_matter_of_syntax(spark):
    # made-up bodies
    bodies = {'{"a":1} junk': False, "NaN": False, "[1]": True, '{"results":"x"}': True, "1,2": False, "": False,
              "{'a':1}": False, '{"a":1,}': False, ' {"a":[1,2]} ': True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in rows.select("body", packed.is_json(F.col("body"))).collect()} == bodies


def test_inner_quotes_in_an_indented_body(spark):
    gap = " " * 40
    body = '{"a":' + gap + '"one "two" three"' + gap + "}"
    fixed = spark.createDataFrame([(body,)], "body string").select(packed.escape_inner_quotes(F.col("body"))).first()[0]
    assert json.loads(fixed) == {"a": 'one "two" three'}


def test_masks_cover_any_number_of_columns(spark):
    # a made-up payload of 150 columns: the second row sends every third one, repeats or nulls the rest
    n = 150
    sent, repeated, nulled = range(0, n, 3), range(1, n, 3), range(2, n, 3)
    rows = [{"S": [{"N": f"M{i}"} for i in range(n)], "C": list(range(n))},
            {"C": [-i for i in sent], "R": sum(1 << i for i in repeated), "Ø": sum(1 << i for i in nulled)}]
    body = json.dumps({"results": [{"result": {"data": {"dsr": {"DS": [{"PH": [{"DM0": rows}]}]}}}}]})
    d = landed.with_payload(docs(spark, [body]))
    assert d.first()["problem"] is None
    second = {c["col_no"]: c["text"] for c in packed.restored_cells(landed.decoded(d)).where("row_no = 1").collect()}
    assert second == {i: str(-i) if i % 3 == 0 else str(i) if i % 3 == 1 else None for i in range(n)}


def test_a_mask_must_be_a_whole_number(spark):
    d = landed.with_payload(docs(spark, [EXAMPLE.replace('"R": 4', '"R": "x"')])).first()
    assert d["payload"] is not None and d["problem"] == "bad_mask"


def test_cells_are_sorted_without_the_names_of_all_columns(spark):
    rows = landed.issue_rows(landed.decoded(landed.with_payload(docs(spark, [EXAMPLE]))))
    plan = rows._jdf.queryExecution().analyzed().toString().splitlines()
    window = next(i for i, line in enumerate(plan) if "Window [" in line)
    assert "_target#" in plan[window + 1] and "names#" not in plan[window + 1]


def test_payloads_are_spread_by_the_size_of_their_bodies(spark, sf001, monkeypatch):
    def tasks():
        rows = landing.ingest_issue_payloads(spark, sf001).select(F.spark_partition_id().alias("task"), "doc_id").distinct().collect()
        assert len(rows) == len({r.doc_id for r in rows})  # a document stays in one task
        return len({r.task for r in rows})

    assert tasks() == 1
    monkeypatch.setattr(landed, "BODY_PER_TASK", 1000, raising=False)
    assert tasks() > 1
