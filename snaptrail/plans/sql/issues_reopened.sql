-- Issues listed Active on a day after their previous usable listing said Fixed.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts),
stats AS (
    SELECT snapshot_date, issue_id,
           count(DISTINCT (issue_published_date, status, fixed_date, title, description, url, product_name)) AS nv
    FROM snap WHERE issue_id IS NOT NULL GROUP BY ALL),
good AS (
    SELECT DISTINCT s.* EXCLUDE (item_index, fetch_timestamp) FROM snap s JOIN stats t USING (snapshot_date, issue_id)
    WHERE t.nv = 1),
seq AS (
    SELECT issue_id, snapshot_date, status, lag(status) OVER w AS prev_status, lag(fixed_date) OVER w AS prev_fixed
    FROM good WINDOW w AS (PARTITION BY issue_id ORDER BY snapshot_date))
SELECT issue_id, snapshot_date AS reopen_date, prev_fixed AS fixed_date_before
FROM seq WHERE status = 'Active' AND prev_status = 'Fixed'
