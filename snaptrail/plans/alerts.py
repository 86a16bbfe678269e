"""The whole daily cycle on live tables: from one fetch's documents to alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snaptrail.operators import diff
from snaptrail.operators.needles import matching
from snaptrail.plans.review import RUN_LOG, VALUES, beside_earlier
from snaptrail.plans.runs import issues_daily_run, roadmap_daily_run
from snaptrail.session import work_dir
from snaptrail.sinks import tables as sink
from snaptrail.sources import landed
from snaptrail.sources.tables import ISSUE_CHANGES, ISSUES_RAW, ROADMAP_CHANGES, ROADMAP_RAW, read_table
from snaptrail.streaming.events import TRIGGER_FOLDER
from snaptrail.streaming.markers import alert_new_markers

DATASETS = {landed.KNOWN_ISSUES: (issues_daily_run, "issues_raw", ISSUES_RAW, ISSUE_CHANGES),
            landed.ROADMAP: (roadmap_daily_run, "roadmap_raw", ROADMAP_RAW, ROADMAP_CHANGES)}
ALERT = ["dataset", "change_date", "rule_name"]


def alerts_of(log: DataFrame, dataset: str, rules: DataFrame) -> DataFrame:
    """Per change day of ``log`` and enabled rule whose needle is in the day's
    marker path: the day's changes by label and the rule's message."""
    days = log.groupBy("change_date").agg(*[
        F.count(F.when(F.col("change") == label, 1)).alias(f"n_{label.lower()}")
        for label in (diff.NEW, diff.DELETED, diff.CHANGED)])
    marker = F.concat(F.lit(f"{TRIGGER_FOLDER.strip('/')}/{dataset}/"), F.col("change_date").cast("string"))
    return (matching(days.select(F.lit(dataset).alias("dataset"), "*", marker.alias("marker")), "marker",
                     rules.where("enabled"), "needle")
            .select(*ALERT, "marker", "n_new", "n_deleted", "n_changed", "subject_line", "headline"))


def process_fetch(spark: SparkSession, root: str, docs: DataFrame, dataset: str, folder: str) -> None:
    """One call of the cycle: take in ``docs`` of one dataset, update its history and log
    under ``folder/<dataset>``, write markers, and alert from those that are new."""
    job, *_ = DATASETS[dataset]
    home = f"{folder}/{dataset}"
    job(spark, root, home, history_path=f"{home}/history", docs=docs, marker_root=folder)
    alert_new_markers(spark, folder, read_table(spark, root, "alert_rules"), f"{folder}/alerts")


def daily_alert_cycle(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Process every landed fetch in time order, one call each, and report the
    alerts that the resulting change logs call for.

    Each call sees its own documents and what earlier calls stored under
    ``folder``; the stored histories in ``root`` are the state before the first.
    """
    folder = folder or work_dir(spark, "alert-cycle")
    docs = read_table(spark, root, "landed_docs")
    for dataset, (_, table, schema, _) in DATASETS.items():
        sink.append_runs(spark, read_table(spark, root, table), f"{folder}/{dataset}/history", schema)
    # one row per fetch run: each is a call of its own
    fetches = docs.where(F.col("dataset").isin(*DATASETS) & F.col("fetch_timestamp").isNotNull()) \
        .select(F.unix_micros("fetch_timestamp").alias("moment"), "dataset", F.to_date("fetch_timestamp").alias("day")) \
        .distinct().orderBy("moment", "dataset").collect()
    for moment, dataset, _ in fetches:
        process_fetch(spark, root, docs.where(F.unix_micros("fetch_timestamp") == moment), dataset, folder)
    out = None
    for dataset, (*_, log_schema) in DATASETS.items():
        landed_days = list({day for _, name, day in fetches if name == dataset})
        log = sink.read_current(spark, f"{folder}/{dataset}/log", log_schema, "change_date") if landed_days \
            else spark.createDataFrame([], log_schema)
        part = alerts_of(log.where(F.col("change_date").isin(landed_days)), dataset, read_table(spark, root, "alert_rules"))
        out = part if out is None else out.unionByName(part)
    return out


def daily_change_review(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every issue change of the landed days beside the row it replaced, newest day first.

    Runs the landed days and reads the log and the history that this stored under
    ``folder``. NEW rows have no earlier row; DELETED rows show their last values twice.
    """
    folder = folder or work_dir(spark, "change-review")
    landed_days = [r[0] for r in issues_daily_run(spark, root, folder).select("change_date").distinct().collect()]
    log = sink.read_current(spark, f"{folder}/log", RUN_LOG, "change_date").where(F.col("change_date").isin(landed_days))
    history = spark.read.schema(StructType([*ISSUES_RAW.fields, StructField("snapshot_date", DateType())])) \
        .parquet(f"{folder}/history")
    pairs = beside_earlier(log, history).withColumn("issue_id", F.coalesce("issue_id_new", "issue_id_old"))
    return pairs.select("issue_id", "change", "change_date", *[f"{c}_{side}" for c in VALUES[1:] for side in ("new", "old")],
                        "fetch_timestamp_old") \
        .orderBy(F.desc("change_date"), F.col("change") != diff.NEW, "issue_id")
