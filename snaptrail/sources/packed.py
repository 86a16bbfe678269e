"""Decoding packed result sets into rows.

A known-issues payload is a nested JSON document. Its rows sit at
``results[0].result.data.dsr.DS[0].PH[0].DM0``; the first row's ``S`` lists the
columns (``N`` an id, optional ``DN`` naming a value dictionary, optional ``T``
a type code). Each row sends only some cells in ``C``: bit ``i`` of ``R``
repeats column ``i`` from the previous restored row, bit ``i`` of ``Ø`` makes
it NULL (repeat wins), and the remaining columns take ``C``'s cells in order.
In a dictionary column an integer cell is a zero-based index into the
payload's ``ValueDicts[DN]``; anything else is a literal. Type 7 cells are
epoch milliseconds.

How it runs on Spark:

* Bodies are parsed with ``from_json`` into a declared schema whose cells are
  ``VARIANT`` so ``1`` and ``"1"`` stay apart. Lenient parsing allows single
  quotes, unquoted names and raw control characters; trailing commas are
  removed first by a regex that skips over string literals.
* Every check that can reject a payload (repeat bit on the first row, a row
  without ``C``, a wrong number of cells, a dictionary index out of range) is
  a higher-order expression over the parsed document, so a verdict needs no
  shuffle.
* Cells are exploded inside the task that parsed them, and dictionary lookups
  happen there, so dictionaries never travel. The carry-forward of repeated
  cells is ``last(..., ignorenulls)`` over a window partitioned by document;
  sent and nulled cells are wrapped in a struct so an explicit NULL is never
  mistaken for "repeat". A document is at most one fetched page, which bounds
  that partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, MapType, StringType, StructField, StructType,
                               VariantType)

NULL_MASK = "Ø"

COLUMN_SPEC = StructType([StructField("N", StringType()), StructField("DN", StringType()),
                          StructField("T", LongType())])
PACKED_ROW = StructType([StructField("S", ArrayType(COLUMN_SPEC)),
                         StructField("C", ArrayType(VariantType())),
                         StructField("R", StringType()),  # as text: a mask has one bit per column, however many
                         StructField(NULL_MASK, StringType())])
SELECT_ENTRY = StructType([
    StructField("Kind", LongType()), StructField("Value", StringType()), StructField("Name", StringType()),
    StructField("GroupKeys", ArrayType(StructType([StructField("Source", StructType([
        StructField("Property", StringType())]))])))])
DATA = StructType([
    StructField("descriptor", StructType([StructField("Select", ArrayType(SELECT_ENTRY))])),
    StructField("dsr", StructType([StructField("DS", ArrayType(StructType([
        StructField("ValueDicts", MapType(StringType(), ArrayType(StringType()))),
        StructField("PH", ArrayType(StructType([StructField("DM0", ArrayType(PACKED_ROW))])))])))]))])
CORRUPT = "_corrupt_record"
RESULTS = StructField("results", ArrayType(StructType([StructField("result", StructType([StructField("data", DATA)]))])))
# A body is read as the first of two entries; the second has to come out as it was put in.
ENTRY = StructType([RESULTS, StructField("end", LongType())])
PAYLOAD = StructType([StructField("body", ArrayType(ENTRY)), StructField(CORRUPT, StringType())])

LENIENT = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true", "allowNonNumericNumbers": "false",
           "allowUnquotedControlChars": "true", "mode": "PERMISSIVE",
           "columnNameOfCorruptRecord": CORRUPT}
STRICT = LENIENT | {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
                    "allowUnquotedControlChars": "false"}

# A string literal (kept as is) or a comma directly before a closing bracket
# (dropped): removes trailing commas without touching text inside strings.
TRAILING_COMMA = r'''("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')|,(\s*[\]}])'''

# Resolved column names of the known-issues list and the history column each
# one binds to.
ISSUE_COLUMN_NAMES = {
    "Issue ID": "issue_id",
    "Issue Publish Date": "issue_published_date",
    "Status": "status",
    "Fixed Date": "fixed_date",
    "Title_": "title",
    "Description": "description",
    "URL": "url",
    "ProductName": "product_name",
    "Item Index": "item_index",
}
EPOCH_MILLIS = 7
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# --------------------------------------------------------------------- parsing

def escape_inner_quotes(body: Column) -> Column:
    """Repair pass for bodies that stay broken under lenient parsing: escape
    double quotes that can only be inside a string (``"a "b" c"``).

    Quotes that open a value (after ``[ { , :``), close one (before ``, : } ]``)
    or are escaped already are set aside first, with any white space between."""
    aside, escaped = "\x01", "\x02"
    text = F.replace(body, F.lit('\\"'), F.lit(escaped))
    text = F.regexp_replace(text, r'([\[{,:]\s*+)"', f"$1{aside}")
    text = F.regexp_replace(text, r'"(\s*+[,:}\]])', f"{aside}$1")
    text = F.replace(text, F.lit('"'), F.lit(escaped))
    return F.replace(F.replace(text, F.lit(aside), F.lit('"')), F.lit(escaped), F.lit('\\"'))


def without_trailing_commas(body: Column) -> Column:
    return F.regexp_replace(body, TRAILING_COMMA, "$1$2")


SYNTAX_ONLY = StructType([StructField("body", ArrayType(VariantType())), StructField(CORRUPT, StringType())])


def _followed(body: Column, end: Column) -> Column:
    """``body`` and ``end`` as the two entries of an array. A parser stops after the value it
    reads, so text after a good payload only shows if something behind it is missed."""
    return F.concat(F.lit('{"body":['), body, F.lit(","), end, F.lit("]}"))


def _mark(body: Column) -> Column:
    return F.xxhash64(body)


def is_json(body: Column, options: dict[str, str] = STRICT) -> Column:
    """True when the whole body is exactly one JSON value under ``options``, whatever its shape."""
    parsed = F.from_json(_followed(body, _mark(body).cast("string")), SYNTAX_ONLY, options)
    whole = parsed[CORRUPT].isNull() & (F.size(parsed["body"]) == 2) \
        & (F.try_variant_get(F.get(parsed["body"], 1), "$", "bigint") == _mark(body))
    return F.coalesce(whole, F.lit(False))


def parse_lenient(body: Column) -> Column:
    """Lenient parse of a body, to be read with :func:`payload_in`."""
    end = F.concat(F.lit('{"end":'), _mark(body).cast("string"), F.lit("}"))
    return F.from_json(_followed(without_trailing_commas(body), end), PAYLOAD, LENIENT)


def payload_in(parsed: Column, body: Column) -> Column:
    """The payload that :func:`parse_lenient` read, NULL when ``body`` isn't one or isn't only one."""
    whole = parsed[CORRUPT].isNull() & (F.size(parsed["body"]) == 2) & (F.get(parsed["body"], 1)["end"] == _mark(body))
    return F.when(whole, F.get(parsed["body"], 0))


def data_of(payload: Column) -> Column:
    return F.get(payload["results"], 0)["result"]["data"]


def packed_rows(payload: Column) -> Column:
    """``DM0`` of the first result set, NULL when the path is missing."""
    ds = F.get(data_of(payload)["dsr"]["DS"], 0)
    return F.get(ds["PH"], 0)["DM0"]


def value_dicts(payload: Column) -> Column:
    return F.get(data_of(payload)["dsr"]["DS"], 0)["ValueDicts"]


# ---------------------------------------------------------------- cell helpers

MASK = "^[0-9]+$"
WORD_BITS, CHUNK_DIGITS = 30, 9  # a word times 10^9 still fits a BIGINT


def _mask_words(mask: Column) -> Column:
    """A mask's decimal text as 30-bit words, lowest first.

    The digits are taken nine at a time; each step multiplies the words so far
    by 10^9 and adds the next nine digits, passing what overflows a word on.
    """
    digits = F.coalesce(mask, F.lit("0"))
    n_chunks = F.ceil(F.length(digits) / CHUNK_DIGITS).cast("int")
    padded = F.lpad(digits, n_chunks * CHUNK_DIGITS, F.lit("0"))
    chunks = F.transform(F.sequence(F.lit(0), n_chunks - 1), lambda k: F.substring(
        padded, k * CHUNK_DIGITS + 1, F.lit(CHUNK_DIGITS)).try_cast("bigint"))
    none = F.array().cast("array<bigint>")

    def push(words, chunk):
        def step(acc, word):
            value = word * 10 ** CHUNK_DIGITS + acc["carry"]
            return F.struct(F.concat(acc["words"], F.array(value % 2 ** WORD_BITS)).alias("words"),
                            F.shiftright(value, WORD_BITS).alias("carry"))
        return F.aggregate(words, F.struct(none.alias("words"), chunk.alias("carry")), step,
                           lambda acc: F.concat(acc["words"], F.array(acc["carry"])))

    return F.when(mask.isNull(), none).otherwise(F.aggregate(chunks, none, push))


def _bit(words: Column, i: Column) -> Column:
    word = F.coalesce(F.get(words, F.floor(i / WORD_BITS).cast("int")), F.lit(0).cast("bigint"))
    return F.getbit(word, i % WORD_BITS) == 1


def _bad_mask(row: Column) -> Column:
    return F.coalesce(~row["R"].rlike(MASK), F.lit(False)) | F.coalesce(~row[NULL_MASK].rlike(MASK), F.lit(False))


def laid_out(payload: Column) -> Column:
    """Each packed row as its cells ``C`` with the numbers of the columns it
    ``repeated`` and of those it ``sent``, the latter in the order of ``C``.
    NULL for a payload without rows, without columns or with a mask that is no number."""
    rows = packed_rows(payload)
    columns = F.sequence(F.lit(0), F.size(F.get(rows, 0)["S"]) - 1)
    masks = F.transform(rows, lambda r: F.struct(
        r["C"].alias("C"), _mask_words(r["R"]).alias("rep"), _mask_words(r[NULL_MASK]).alias("nul")))
    laid = F.transform(masks, lambda r: F.struct(
        r["C"].alias("C"), F.filter(columns, lambda i: _bit(r["rep"], i)).alias("repeated"),
        F.filter(columns, lambda i: ~_bit(r["rep"], i) & ~_bit(r["nul"], i)).alias("sent")))
    return F.when((F.size(F.get(rows, 0)["S"]) > 0) & ~F.exists(rows, _bad_mask), laid)


def _is_int(cell: Column) -> Column:
    return F.schema_of_variant(cell).isin(*INTEGER_TYPES)


def _is_null(cell: Column) -> Column:
    return cell.isNull() | (F.schema_of_variant(cell) == "VOID")


def _dict_for(dicts: Column, spec: Column) -> Column:
    return F.when(spec["DN"].isNotNull(), F.try_element_at(dicts, spec["DN"]))


def _bad_index(cell: Column, spec: Column, dicts: Column) -> Column:
    d = _dict_for(dicts, spec)
    idx = F.try_variant_get(cell, "$", "bigint")
    return spec["DN"].isNotNull() & _is_int(cell) & (
        d.isNull() | (idx < 0) | (idx >= F.size(d)))


def cell_text(cell: Column, spec: Column, dicts: Column) -> Column:
    """A sent cell as text: dictionary value, UTC time text, or the literal."""
    idx = F.try_variant_get(cell, "$", "bigint")
    millis = F.when(spec["T"] == EPOCH_MILLIS, F.timestamp_millis(idx))
    return (F.when(_is_null(cell), F.lit(None).cast("string"))
            .when(spec["DN"].isNotNull() & _is_int(cell), F.get(_dict_for(dicts, spec), idx.cast("int")))
            .when((spec["T"] == EPOCH_MILLIS) & _is_int(cell), F.date_format(millis, "yyyy-MM-dd HH:mm:ss"))
            .otherwise(F.try_variant_get(cell, "$", "string")))


def cell_json(cell: Column) -> Column:
    """A sent cell as compact JSON text (``1`` vs ``"1"``); NULL for null."""
    return F.when(~_is_null(cell), F.to_json(cell))


# --------------------------------------------------------------------- verdict

def decode_problem(payload: Column, laid: Column) -> Column:
    """NULL when every row of a parsed payload can be restored, else the
    first problem found: ``no_rows_path``, ``no_columns``, ``bad_mask``,
    ``repeat_on_first_row``, ``missing_cells``, ``cell_count`` or
    ``bad_dictionary_index``. ``laid`` holds its :func:`laid_out` rows."""
    rows = packed_rows(payload)
    cols = F.get(rows, 0)["S"]
    dicts = value_dicts(payload)

    def bad_index(r):
        return F.exists(F.sequence(F.lit(1), F.size(r["C"])), lambda k: _bad_index(
            F.get(r["C"], k - 1), F.get(cols, F.get(r["sent"], k - 1)), dicts)) & (F.size(r["C"]) > 0)

    return (F.when(rows.isNull(), "no_rows_path")
            .when(F.size(rows) == 0, F.lit(None))
            .when(cols.isNull() | (F.size(cols) == 0), "no_columns")
            .when(F.exists(rows, _bad_mask), "bad_mask")
            .when(F.size(F.get(laid, 0)["repeated"]) > 0, "repeat_on_first_row")
            .when(F.exists(rows, lambda r: r["C"].isNull()), "missing_cells")
            .when(F.exists(laid, lambda r: F.size(r["C"]) != F.size(r["sent"])), "cell_count")
            .when(F.exists(laid, bad_index), "bad_dictionary_index"))


# ---------------------------------------------------------------- explode/restore

def sent_cells(payload: Column, laid: Column) -> Column:
    """For each row, what it sent for every column: the cell as JSON and as text, NULL where
    it repeats the row before. Dictionary values are looked up here, with the document at hand."""
    cols, dicts = F.get(packed_rows(payload), 0)["S"], value_dicts(payload)

    def cells(row):
        def cell(i):
            spec = F.get(cols, i)
            # a column that is not sent has position 0, hence no cell: it is NULL or repeated
            sent = F.get(row["C"], F.array_position(row["sent"], i).cast("int") - 1)
            value = F.struct(cell_json(sent).alias("json"), cell_text(sent, spec, dicts).alias("text"))
            return F.struct(i.alias("col_no"), spec["N"].alias("col_id"),
                            F.when(~F.array_contains(row["repeated"], i), value).alias("sent"))
        return F.transform(F.sequence(F.lit(0), F.size(cols) - 1), cell)

    return F.transform(laid, cells)


def restored_cells(docs: DataFrame, keep=(), values=("json", "text"), **of_cell: Column) -> DataFrame:
    """``doc_id, row_no, col_no, col_id, json, text`` for every cell of ``docs``, which have
    the :func:`sent_cells` of each document in ``cells``.

    ``json`` is the restored cell before dictionary lookup, ``text`` after it.
    Ordering by column then row inside a document lets one window carry each
    column's last sent value forward; a column's first row is never a repeat.
    ``of_cell`` adds columns that follow from a document and a ``col_no``. They are worked out
    before cells are sorted, and only the ``values`` asked for are sorted with them.
    """
    rows = docs.select("*", F.posexplode("cells").alias("row_no", "_row"))
    sent = F.when(F.col("sent").isNotNull(), F.struct(*[F.col("sent")[v].alias(v) for v in values]))
    cells = rows.select("*", F.inline("_row")).select(
        "doc_id", *keep, F.col("row_no").cast("int").alias("row_no"), F.col("col_no").cast("int").alias("col_no"), "col_id",
        sent.alias("sent"), *[column.alias(name) for name, column in of_cell.items()])
    w = Window.partitionBy("doc_id").orderBy("col_no", "row_no")
    restored = F.last(F.col("sent"), ignorenulls=True).over(w)
    return cells.select("doc_id", *keep, "row_no", "col_no", "col_id", *[restored[v].alias(v) for v in values], *of_cell)


def column_names(payload: Column) -> Column:
    """``ARRAY<STRUCT<col_id, name>>``: each packed column named from the
    descriptor entry whose ``Value`` is its ``N`` (group keys name themselves
    by ``Property``; measures by the part after the first dot of ``Name``,
    without its closing character)."""
    select = data_of(payload)["descriptor"]["Select"]
    cols = F.get(packed_rows(payload), 0)["S"]

    def name(spec):
        entry = F.get(F.filter(select, lambda s: s["Value"] == spec["N"]), 0)
        piece = F.get(F.split(entry["Name"], r"\."), 1)
        measure = F.substring(piece, F.lit(1), F.length(piece) - 1)
        group_key = F.get(entry["GroupKeys"], 0)["Source"]["Property"]
        return F.struct(spec["N"].alias("col_id"),
                        F.when(entry["Kind"] == 1, group_key).otherwise(measure).alias("name"))

    return F.transform(cols, name)


def target_of(name: Column) -> Column:
    """The history column a resolved name binds to, NULL for other names."""
    mapping = F.create_map(*[F.lit(x) for kv in ISSUE_COLUMN_NAMES.items() for x in kv])
    return F.try_element_at(mapping, name)
