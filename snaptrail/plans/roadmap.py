"""Jobs over the roadmap snapshot history.

The roadmap has no natural key. Current jobs key an item by (title, area),
with a NULL title a value like any other, and report a deadline move as
CHANGED (:data:`snaptrail.spec.ROADMAP`). The row-identity jobs keep the
old (title, area, deadline) identity, where a move is NEW plus DELETED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.deadlines import quarter_of, year_of
from snaptrail.operators import diff, versions
from snaptrail.operators import snapshots as snap
from snaptrail.operators.similar import most_similar
from snaptrail.session import work_dir
from snaptrail.sinks import tables as sink
from snaptrail.sources.tables import ROADMAP_CHANGES, ROADMAP_RAW, conform_union, read_table
from snaptrail.spec import ROADMAP

COLUMNS = list(ROADMAP.columns)
IDENTITY = ["title", "area", "deadline"]


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roadmap_raw")


def latest_roadmap(spark: SparkSession, root: str) -> DataFrame:
    """The roadmap as last fetched, by area then title (NULL titles first)."""
    return (snap.latest_snapshot(_history(spark, root))
            .orderBy(F.col("area").asc_nulls_first(), F.col("title").asc_nulls_first()))


def new_rows(spark: SparkSession, root: str, as_of="2024-03-05") -> DataFrame:
    """Distinct rows of ``as_of`` whose (title, area, deadline) was absent before."""
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    return diff.new_rows(cur, prev, IDENTITY).select(*COLUMNS)


def deleted_rows(spark: SparkSession, root: str, as_of="2024-03-05") -> DataFrame:
    """Distinct previous rows whose (title, area, deadline) is absent on ``as_of``."""
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    return diff.deleted_rows(cur, prev, IDENTITY).select(*COLUMNS)


def moved_rows(spark: SparkSession, root: str, as_of="2024-03-05") -> DataFrame:
    """Items known before under (title, area) that now carry an unseen deadline."""
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    return diff.moved_rows(cur, prev, ["title", "area"], ["deadline"]).select(*COLUMNS)


def legacy_roadmap_diff(spark: SparkSession, root: str, as_of="2024-03-05") -> DataFrame:
    """NEW and DELETED rows under the old identity and plain equality.

    Repeats are kept, and a row with a NULL in its identity never matches, so
    it is always both NEW and DELETED.
    """
    cur, prev = snap.snapshot_pair(_history(spark, root), as_of)
    day = snap.day_lit(as_of)
    new = diff.unmatched_rows(cur, prev, IDENTITY).select(*COLUMNS, F.lit(diff.NEW).alias("change"))
    gone = diff.unmatched_rows(prev, cur, IDENTITY).select(*COLUMNS, F.lit(diff.DELETED).alias("change"))
    return new.unionByName(gone).withColumn("change_date", day)


def roadmap_change_backfill(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The whole roadmap change log rebuilt from the history, moves as CHANGED,
    stored partitioned by change date (every snapshot day gets a version)."""
    path = f"{folder or work_dir(spark, 'roadmap-backfill')}/log"
    history = _history(spark, root)
    days = snap.daily_runs(history).select("snapshot_date")
    sink.write_versions(spark, diff.track_changes(history, ROADMAP), path, "change_date", days)
    return sink.read_current(spark, path, ROADMAP_CHANGES, "change_date")


def roadmap_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Items listed with two or more distinct deadlines in one daily snapshot."""
    v = diff.key_violations(snap.daily_snapshots(_history(spark, root)), ROADMAP)
    return v.withColumnRenamed("n_variants", "n_deadlines")


def area_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per change day, area and label, how many items changed."""
    changes = diff.track_changes(_history(spark, root), ROADMAP)
    return changes.groupBy("change_date", "area", "change").agg(F.count(F.lit(1)).alias("n_items"))


def roadmap_deadline_slips(spark: SparkSession, root: str) -> DataFrame:
    """How often each item's deadline moved, with its first and latest one."""
    keyed = diff.keyed_snapshots(snap.daily_snapshots(_history(spark, root)), ROADMAP)
    moves = versions.usable_moves(keyed, ["title", "area"], "deadline")
    return moves.select("title", "area", "n_snapshots", "n_moves",
                        F.col("first_value").alias("first_deadline"),
                        F.col("last_value").alias("last_deadline"))


def roadmap_versions(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each item's deadline."""
    h = _history(spark, root)
    keyed = diff.keyed_snapshots(snap.daily_snapshots(h), ROADMAP)
    v = versions.validity_intervals(keyed, snap.snapshot_index(h), ["title", "area"], ["deadline"])
    return v.select("title", "area", "valid_from", "valid_to", "deadline")


def normalize_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct deadline text with the quarter and year it names, if any."""
    counts = _history(spark, root).groupBy("deadline").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("deadline", quarter_of("deadline").alias("quarter"),
                         year_of("deadline").alias("year"), "n_rows")


WORD = r"[\p{L}\p{M}\p{Nd}]+"


def roadmap_renames(spark: SparkSession, root: str) -> DataFrame:
    """Each item that vanished beside the new items of its area and day whose
    titles share the largest part of their words with it."""
    history = conform_union([_history(spark, root), read_table(spark, root, "roadmap_weekly")], ROADMAP_RAW)
    items = snap.daily_snapshots(history).where(F.col("title").isNotNull()) \
        .select("snapshot_date", "title", "area").distinct()
    pairs = snap.date_pairs(history).where(F.col("prev_date").isNotNull())
    sides = F.array(F.struct(F.col("change_date").alias("day"), F.col("change_date"), F.lit(True).alias("later")),
                    F.struct(F.col("prev_date").alias("day"), F.col("change_date"), F.lit(False).alias("later")))
    seen = items.join(pairs.select(F.inline(sides)), F.col("snapshot_date") == F.col("day")) \
        .groupBy("change_date", "area", "title") \
        .agg(F.min("later").alias("added"), (~F.max("later")).alias("removed")).where("added or removed")
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0)))
    return most_similar(seen.select("change_date", "area", "title", "added", words.alias("words")), ["change_date", "area"])
