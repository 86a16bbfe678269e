"""Storage events as a stream: dedupe, marker detection, activity, alerts.

Storage events are delivered at least once and sometimes hours or days late.
Each job here reads the event table as a file stream, drops redeliveries by
``event_id`` (the dedupe state keeps every id, because an event however late
must still be recognised; the session's RocksDB state store keeps that state
off the JVM heap), and writes to a checkpointed sink:

* file sinks (append mode) are exactly-once through their own commit log;
* ``foreachBatch`` sinks write each micro-batch attempt into a fresh folder
  and record the attempt last; readers take one recorded attempt per batch,
  so a batch replayed after a failure neither doubles nor deletes rows.

``run_available`` drives a query over everything available and stops, which
is how a scheduled job consumes the stream; a restart with the same
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snaptrail.operators.needles import matching
from snaptrail.session import ensure_utc, work_dir
from snaptrail.sinks.tables import commit_batch, new_version, read_committed
from snaptrail.sources.tables import FILE_EVENTS, read_table

CREATED = "Storage.FileCreated"
CREATE_API = "CreateFile"
TRIGGER_FOLDER = "/Files/trigger_blobs/"
LATE_SECONDS = 3600


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """The table ``<root>/<name>.parquet`` read as a file stream.

    A table folder is streamed as it is (each new part file is new input); a
    single-file table among others in ``root`` is picked out by name.
    """
    ensure_utc(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def event_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "file_events", FILE_EVENTS)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; fail loudly on error."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def dedupe(events: DataFrame) -> DataFrame:
    """Keep each ``event_id`` once; redeliveries are identical rows, so
    filtering before deduping gives the same result with less state."""
    return events.dropDuplicates(["event_id"])


def created_events(events: DataFrame, prefix: str = TRIGGER_FOLDER) -> DataFrame:
    """Marker-file creations under ``prefix`` with their dataset folder and
    marker name (batch or streaming input alike)."""
    m = events.where((F.col("event_type") == CREATED)
                     & F.coalesce(F.col("data.api").contains(CREATE_API), F.lit(False))
                     & F.col("subject").contains(prefix))
    dataset = F.regexp_extract("subject", re.escape(prefix) + "([^/]*)", 1)
    marker = F.regexp_extract("subject", "([^/]*)$", 1)
    return m.select("event_id", dataset.alias("dataset"), marker.alias("marker"), "subject",
                    "event_time", "ingestion_time")


def _file_sink(df: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run ``df`` into a Parquet sink and return what the sink holds."""
    run_available(df.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def watch_markers(spark: SparkSession, root: str) -> DataFrame:
    """The stream of new marker files: each creation event once."""
    return dedupe(created_events(event_stream(spark, root)))


def created_marker_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Marker files created under the trigger folder, each event once."""
    folder = folder or work_dir(spark, "marker-events")
    return _file_sink(watch_markers(spark, root), f"{folder}/out", f"{folder}/checkpoint")


def dedupe_event_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The event stream with every redelivered event dropped."""
    folder = folder or work_dir(spark, "events-deduped")
    return _file_sink(dedupe(event_stream(spark, root)), f"{folder}/out", f"{folder}/checkpoint")


def route_alerts(markers: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per marker event and enabled rule whose needle is in the subject."""
    return matching(markers, "subject", rules.where("enabled"), "needle") \
        .select("event_id", "rule_name", "subject", "ingestion_time", "subject_line", "headline")


def marker_alert_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Route each marker creation to every matching enabled rule, once, into
    an outbox table."""
    folder = folder or work_dir(spark, "alert-outbox")
    alerts = route_alerts(watch_markers(spark, root), read_table(spark, root, "alert_rules"))
    return _file_sink(alerts, f"{folder}/outbox", f"{folder}/checkpoint")


def activity_keys(events: DataFrame) -> DataFrame:
    """``workspace`` (first path segment), UTC hour and API of each event."""
    return events.select(
        F.get(F.split("subject", "/"), 1).alias("workspace"),
        F.date_trunc("hour", "event_time").alias("window_start"),
        F.col("data.api").alias("api"))


def file_activity_windows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly event counts per workspace and API, late events included.

    A streaming aggregate in update mode: every micro-batch writes the new
    running counts of the keys it touched; the current table is the latest
    count per key.
    """
    folder = folder or work_dir(spark, "file-activity")
    counts = (activity_keys(dedupe(event_stream(spark, root)))
              .groupBy("workspace", "window_start", "api").agg(F.count(F.lit(1)).alias("n_events")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch writes a new attempt; committed attempts are read
        attempt = new_version()
        batch.write.parquet(f"{folder}/updates/batch_id={batch_id}/attempt={attempt}")
        commit_batch(spark, folder, batch_id, attempt)

    run_available(counts.writeStream.outputMode("update").foreachBatch(write_batch), f"{folder}/checkpoint")
    updates = read_committed(spark, folder, "updates", counts.schema)
    return (updates.groupBy("workspace", "window_start", "api")
            .agg(F.max_by("n_events", "batch_id").alias("n_events")))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of event time: events, events over an hour late, worst delay."""
    delay = (F.unix_micros("ingestion_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    # redeliveries are identical rows: dedupe on the three narrow values only
    events = (read_table(spark, root, "file_events")
              .select("event_id", F.to_date("event_time").alias("day"), delay.alias("delay")).distinct())
    return (events.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("n_late"),
                 F.max("delay").cast("double").alias("max_delay_s")))
