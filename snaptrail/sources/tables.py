"""Declared schemas of the tracked tables and a reader that enforces them.

Histories are read with their declared schema rather than an inferred one, so
a run whose rows were all NULL in a column (for example ``fixed_date``) still
yields a DATE column, and columns bind by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.session import ensure_utc
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
          "DATE": DateType(), "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType()}


def _fields(*cols: str) -> StructType:
    """``_fields("a BIGINT", "b STRING")``: a flat schema of simple types."""
    return StructType([StructField(c.split()[0], _TYPES[c.split()[1]]) for c in cols])


ISSUES_RAW = _fields(
    "issue_id BIGINT", "issue_published_date DATE", "status STRING", "fixed_date DATE",
    "title STRING", "description STRING", "url STRING", "product_name STRING",
    "item_index BIGINT", "fetch_timestamp TIMESTAMP")

ROADMAP_RAW = _fields("title STRING", "deadline STRING", "area STRING", "fetch_timestamp TIMESTAMP")

CHANGE_COLUMNS = _fields("change STRING", "change_date DATE")

ISSUE_CHANGES = StructType(ISSUES_RAW.fields + CHANGE_COLUMNS.fields)
ROADMAP_CHANGES = StructType(ROADMAP_RAW.fields + CHANGE_COLUMNS.fields)

LANDED_DOCS = _fields(
    "doc_id BIGINT", "dataset STRING", "source_id STRING", "url STRING", "http_status INT",
    "body STRING", "fetch_timestamp TIMESTAMP")

WATCH_SOURCES = _fields(
    "source_id STRING", "dataset STRING", "area STRING", "url STRING", "enabled BOOLEAN",
    "added_at TIMESTAMP", "id_from BIGINT", "id_to BIGINT")

EVENT_DATA = _fields("api STRING", "content_length BIGINT", "blob_url STRING")

FILE_EVENTS = StructType(
    _fields("event_id STRING", "event_type STRING", "subject STRING").fields
    + [StructField("data", EVENT_DATA)]
    + _fields("event_time TIMESTAMP", "ingestion_time TIMESTAMP").fields)

ALERT_RULES = _fields(
    "rule_name STRING", "needle STRING", "subject_line STRING", "headline STRING", "enabled BOOLEAN")

SCHEMAS = {
    "issues_raw": ISSUES_RAW,
    "roadmap_raw": ROADMAP_RAW,
    "roadmap_weekly": ROADMAP_RAW,
    "issue_changes": ISSUE_CHANGES,
    "roadmap_changes": ROADMAP_CHANGES,
    "landed_docs": LANDED_DOCS,
    "watch_sources": WATCH_SOURCES,
    "file_events": FILE_EVENTS,
    "alert_rules": ALERT_RULES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema, if it has one."""
    ensure_utc(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type.

    Missing columns become typed NULLs; extra columns are dropped. ``try_cast``
    keeps a single malformed value from failing the whole job under ANSI mode.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_union(frames, schema: StructType) -> DataFrame:
    """Stack ``frames`` under ``schema``: each binds by column name and is cast
    to the declared types; duplicates are kept."""
    frames = [conform(f, schema) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
