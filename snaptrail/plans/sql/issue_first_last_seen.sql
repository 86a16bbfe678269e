-- Per issue: first and last snapshot day listing it, how many days, first day seen Fixed, listed in the latest.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts)
SELECT issue_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS n_snapshots,
       min(CASE WHEN status = 'Fixed' THEN snapshot_date END) AS first_seen_fixed,
       max(snapshot_date) = (SELECT max(d) FROM runs) AS in_latest
FROM snap WHERE issue_id IS NOT NULL GROUP BY issue_id
