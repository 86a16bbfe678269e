"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<name>.sql`` file computes one job's result over the tables
registered as views under their own names; ``ORACLES`` maps the job to it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLES = {
    "track_changes_range": "issue_changes_in_range",
    "issues_change_backfill": "issue_changes_all_days",
    "net_changes_between": "issue_changes_between_two_days",
    "legacy_calendar_diff": "issue_changes_calendar_previous",
    "legacy_null_unsafe_diff": "issue_changes_null_unsafe",
    "changed_rows": "issues_changed_on_day",
    "suppress_logged": "issues_changed_not_yet_logged",
    "new_keys": "issues_new_on_day",
    "deleted_keys": "issues_gone_on_day",
    "issue_list_as_of": "issue_list_at_moment",
    "latest_snapshot": "issue_list_latest",
    "snapshot_pair": "issue_snapshot_pair",
    "daily_snapshots": "issue_daily_snapshots",
    "key_violations": "issue_key_conflicts",
    "collapse_by_key": "issue_column_minima",
    "top_n_recent_issues": "issues_most_recent_500",
    "write_change_log": "issue_log_after_day_written",
    "roadmap_change_backfill": "roadmap_changes_all_days",
    "area_change_summary": "roadmap_area_change_counts",
    "new_rows": "roadmap_rows_new_on_day",
    "deleted_rows": "roadmap_rows_gone_on_day",
    "moved_rows": "roadmap_rows_moved_on_day",
    "legacy_roadmap_diff": "roadmap_changes_plain_equality",
    "roadmap_key_violations": "roadmap_key_conflicts",
    "roadmap_deadline_slips": "roadmap_deadline_moves",
    "roadmap_versions": "roadmap_deadline_intervals",
    "normalize_deadlines": "roadmap_deadline_quarters",
    "latest_roadmap": "roadmap_latest",
    "scan_sources": "landed_docs_by_catalog_url",
    "url_mismatch_report": "landed_url_mismatches",
    "source_health": "source_fetch_health",
    "late_event_report": "storage_event_delays",
    "created_marker_events": "marker_creations",
    "dedupe_event_stream": "storage_events_once",
    "marker_alert_stream": "marker_alert_outbox",
    "file_activity_windows": "hourly_storage_activity",
    "source_outage_streaks": "source_failure_streaks",
    "roadmap_renames": "roadmap_likely_renames",
}

# Jobs whose row order is part of their result.
ORDERED = {
    "latest_snapshot": [("issue_id", "desc_nulls_last")],
    "latest_roadmap": [("area", "asc"), ("title", "asc_nulls_first")],
    "top_n_recent_issues": [("rank", "asc")],
}


def load(name: str) -> str:
    return (SQL_DIR / f"{ORACLES[name]}.sql").read_text()


def load_all() -> dict[str, str]:
    return {name: load(name) for name in ORACLES}
