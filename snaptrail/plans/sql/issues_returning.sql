-- Issues listed again after missing one or more snapshot days.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts),
idx AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM runs),
listed AS (SELECT DISTINCT s.issue_id, s.snapshot_date, x.i FROM snap s JOIN idx x ON s.snapshot_date = x.d
           WHERE s.issue_id IS NOT NULL),
seq AS (SELECT issue_id, snapshot_date, i, lag(i) OVER w AS prev_i, lag(snapshot_date) OVER w AS prev_d
        FROM listed WINDOW w AS (PARTITION BY issue_id ORDER BY i))
SELECT issue_id, snapshot_date AS return_date, CAST(i - prev_i - 1 AS INTEGER) AS missed, prev_d AS last_seen
FROM seq WHERE i - prev_i > 1
