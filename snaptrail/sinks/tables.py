"""Writing histories, change logs and manifests as Parquet tables.

Every write here is idempotent for its unit of work, so a job that is retried
after a lost executor or a failed driver leaves the same tables behind:

* a history append skips runs the history already holds (a run is a fetch time
  and, where the rows name one, the document they came from);
* a change log replaces whole ``change_date`` partitions by adding a newer
  version of them (a day with no changes gets an empty version rather than
  keeping stale rows); readers see only the latest version of each day, and
  no write ever deletes what an earlier run stored.

Spark's file commit protocol makes each write all-or-nothing; the checks
above make a repeated write change nothing that readers see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

TS, DOC = "fetch_timestamp", "doc_id"
VERSIONS = "_versions"
RUNS, APPENDS = "_runs", "_appends"
COMMITS = "_commits"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` under ``schema``, or an empty one if none exists."""
    if exists(spark, path):
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            pass
    return spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Add ``rows`` to the table at ``path``, partitioned by ``parts``.

    The first of them deals the rows out: each of its values goes to one writer, a large
    one to several. A writer keeps the files of up to 64 partitions open, so that it needn't
    hold all its rows to sort them by partition; only what lies beyond is sorted. Nor are
    rows held on their way to the writers, as Spark does when it deals them out to over 200.
    """
    conf = rows.sparkSession.conf
    dealt = min(200, int(conf.get("spark.sql.shuffle.partitions")))
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "64")
    try:
        rows.hint("rebalance", dealt, parts[0]).write.mode("append").partitionBy(*parts).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


LEDGER = StructType([StructField(TS, TimestampType()), StructField(DOC, LongType()), StructField("append", StringType()),
                     StructField("snapshot_date", DateType())])


def stored_runs(spark: SparkSession, path: str, days: list, schema: StructType) -> DataFrame:
    """``fetch_timestamp, doc_id`` of the runs of ``days`` that the history at ``path`` holds.

    They are listed beside the history, by day, when an append starts (``_runs``) and
    confirmed when it is through (``_appends``). Only for an append that never got
    through, or a history older than its list, are the rows of these days read.
    """
    def on_days(table: DataFrame) -> DataFrame:
        here = F.col("snapshot_date").isin([d for d in days if d is not None])
        return table.where(here | F.col("snapshot_date").isNull() if None in days else here)

    done = read_or_empty(spark, f"{path}/{APPENDS}", StructType([LEDGER["append"]])).distinct()
    listed = on_days(read_or_empty(spark, f"{path}/{RUNS}", LEDGER))
    known = listed.join(done, "append", "left_semi").select(TS, DOC)
    if exists(spark, path) and (not exists(spark, f"{path}/{RUNS}") or not listed.join(done, "append", "left_anti").isEmpty()):
        rows = read_or_empty(spark, path, StructType(schema.fields + [LEDGER[DOC], LEDGER["snapshot_date"]]))
        known = known.unionByName(on_days(rows).select(TS, DOC))
    return known.distinct()


def append_runs(spark: SparkSession, rows: DataFrame, path: str, schema: StructType, fetched_at=None) -> None:
    """Append ``rows`` to the history at ``path``, partitioned by snapshot date.

    ``fetched_at``, when given, stamps every row with that one fetch time (a
    run's start). Runs the history already holds are skipped, so appending the
    same run twice adds nothing. A ``doc_id`` column, which is stored too, tells
    documents fetched at the same moment apart. ``rows`` are read more than once, so
    rows that are dear to compute should be stored before.
    """
    if fetched_at is not None:
        rows = rows.withColumn(TS, F.lit(fetched_at).cast("timestamp"))
    if DOC not in rows.columns:
        rows = rows.withColumn(DOC, F.lit(None).cast("bigint"))
    asked = rows.select(TS, F.col(DOC).cast("bigint").alias(DOC)).distinct().withColumn("snapshot_date", F.to_date(TS))
    days = [r[0] for r in asked.select("snapshot_date").distinct().collect()]
    known = stored_runs(spark, path, days, schema)
    same = [asked[c].eqNullSafe(known[c]) for c in (TS, DOC)]
    append = new_version()
    started = asked.join(known, same[0] & same[1], "left_anti").withColumn("append", F.lit(append))
    started.select(*LEDGER.fieldNames()).coalesce(1).write.mode("append").partitionBy("snapshot_date").parquet(f"{path}/{RUNS}")
    fresh = spark.read.schema(LEDGER).parquet(f"{path}/{RUNS}").where(F.col("append") == append).select(TS, DOC)
    if fresh.isEmpty():
        return
    if not known.isEmpty():
        rows = rows.join(fresh, rows[TS].eqNullSafe(fresh[TS]) & rows[DOC].eqNullSafe(fresh[DOC]), "left_semi")
    write_parts(rows.select(*schema.fieldNames(), DOC).withColumn("snapshot_date", F.to_date(TS)), path, "snapshot_date")
    spark.createDataFrame([(append,)], "append string").coalesce(1).write.mode("append").parquet(f"{path}/{APPENDS}")


def new_version() -> str:
    """A version id that sorts after every earlier one (UTC time, then a tag)."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_versions(spark: SparkSession, rows: DataFrame, path: str, part_col: str, values,
                   version: str | None = None) -> str:
    """Store ``rows`` as a new version of the partitions ``values`` (a list, or
    a one-column DataFrame of partition values) of the table at ``path``;
    return the version id.

    Data lands under ``<part_col>=<value>/version=<id>/`` and one small row per
    partition is then appended to ``<path>/_versions``. Readers
    (:func:`read_current`) see, per partition, only its latest recorded
    version, so a partition listed in ``values`` without rows reads as empty,
    a repeated write replaces the previous one for readers, and a write that
    fails before its record is appended is never seen. Nothing is deleted.
    """
    version = version or new_version()
    write_parts(rows.withColumn("version", F.lit(version)), path, part_col, "version")
    if isinstance(values, DataFrame):
        marks = values.select(F.col(values.columns[0]).cast("string").alias("part"),
                              F.lit(version).alias("version")).distinct()
    else:
        marks = spark.createDataFrame(
            [(str(v)[:10] if isinstance(v, (dt.date, dt.datetime)) else str(v), version) for v in values],
            "part string, version string")
    # one record per partition value: a single small file per write
    marks.coalesce(1).write.mode("append").parquet(f"{path}/{VERSIONS}")
    return version


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """``part, version``: the version that readers of the table at ``path`` see of each partition."""
    return spark.read.parquet(f"{path}/{VERSIONS}").groupBy("part").agg(F.max("version").alias("version"))


def read_current(spark: SparkSession, path: str, schema: StructType, part_col: str) -> DataFrame:
    """The table at ``path`` as of each partition's latest recorded version.

    The versions are looked up first (one per partition), so that the scan opens only
    their folders, however often a partition was replaced.
    """
    stored = StructType(schema.fields + [StructField("version", StringType())])
    chosen = [f"{r.part}/{r.version}" for r in current_versions(spark, path).toLocalIterator()]
    folder = F.concat(F.coalesce(F.col(part_col).cast("string"), F.lit("None")), F.lit("/"), F.col("version"))
    return spark.read.schema(stored).parquet(path).where(folder.isin(chosen)).select(*schema.fieldNames())


def replaced_versions(spark: SparkSession, path: str) -> DataFrame:
    """``part, version`` of the versions that no reader sees any more. Nothing here deletes
    them; whoever looks after the storage may, once no job that began earlier is running."""
    return spark.read.parquet(f"{path}/{VERSIONS}").distinct().join(current_versions(spark, path), ["part", "version"], "left_anti")


def seed_versions(spark: SparkSession, rows: DataFrame, path: str, part_col: str) -> None:
    """Start a versioned table at ``path`` from ``rows`` (version ``0``) unless
    one is already there."""
    if exists(spark, f"{path}/{VERSIONS}"):
        return
    write_versions(spark, rows, path, part_col, rows.select(part_col), version="0")


def commit_batch(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    """Record that micro-batch ``batch_id`` wrote everything under ``attempt``."""
    spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string") \
        .write.mode("append").parquet(f"{path}/{COMMITS}")


def read_committed(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """Rows of ``<path>/<table>/batch_id=<n>/attempt=<a>`` from one committed
    attempt per batch, with their ``batch_id``. A batch replayed after a
    failure writes a new attempt folder instead of deleting the old one; the
    first committed attempt wins, and uncommitted ones are never read."""
    stored = StructType(schema.fields + [StructField("batch_id", LongType()), StructField("attempt", StringType())])
    if not exists(spark, f"{path}/{COMMITS}") or not exists(spark, f"{path}/{table}"):
        return spark.createDataFrame([], StructType(stored.fields[:-1]))
    chosen = (spark.read.parquet(f"{path}/{COMMITS}").groupBy("batch_id")
              .agg(F.min("attempt").alias("attempt")))
    rows = spark.read.schema(stored).parquet(f"{path}/{table}")
    return rows.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames(), "batch_id")
