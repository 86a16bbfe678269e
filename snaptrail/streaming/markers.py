"""Alerts from the marker folder itself: each new file there, whoever put it, once.

The stream's checkpoint knows which files were read, and the outbox is a file sink that
commits whole batches, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.needles import matching
from snaptrail.plans.review import change_counts
from snaptrail.session import ensure_utc, work_dir
from snaptrail.sinks.markers import FOLDER, file_system, write_markers
from snaptrail.sources.tables import read_table
from snaptrail.streaming.events import run_available

OUTBOX = "marker string, rule_name string, subject_line string, headline string, ingestion_time timestamp"


def new_markers(spark: SparkSession, marker_root: str) -> DataFrame:
    """``marker, ingestion_time`` of every file below the marker folder, as a stream.

    ``marker`` is the path from ``Files/`` on, ``ingestion_time`` when the file came to be.
    """
    ensure_utc(spark)
    folder = f"{marker_root.rstrip('/')}/{FOLDER}"
    fs, path_of = file_system(spark, folder)
    fs.mkdirs(path_of(folder))
    files = (spark.readStream.schema("value string").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("maxFileAge", "36500d")  # a marker counts however long nobody has looked
             .text(folder))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(F.regexp_extract(path, f"(?s)^.*/({FOLDER}/.*)$", 1).alias("marker"),
                        F.col("_metadata.file_modification_time").alias("ingestion_time"))


def alert_new_markers(spark: SparkSession, marker_root: str, rules: DataFrame, folder: str) -> DataFrame:
    """Adds an alert for each marker that came since the last call, and enabled rule whose
    needle is in it, to the outbox under ``folder``; returns the whole outbox."""
    alerts = matching(new_markers(spark, marker_root), "marker", rules.where("enabled"), "needle") \
        .select("marker", "rule_name", "subject_line", "headline", "ingestion_time")
    run_available(alerts.writeStream.format("parquet").option("path", f"{folder}/outbox").outputMode("append"),
                  f"{folder}/checkpoint")
    return spark.read.schema(OUTBOX).parquet(f"{folder}/outbox")


def marker_folder_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write a marker for every logged day with changes below ``folder``, and alert each
    matching rule once per marker found there."""
    folder = folder or work_dir(spark, "marker-alerts")
    counts = change_counts({"known_issues": read_table(spark, root, "issue_changes"),
                            "roadmap": read_table(spark, root, "roadmap_changes")})
    write_markers(spark, counts, folder)
    return alert_new_markers(spark, folder, read_table(spark, root, "alert_rules"), f"{folder}/alerts")
