-- Per snapshot day: issues whose status differs from the previous snapshot day, by from/to status.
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
pairs AS (SELECT d AS change_date, lag(d) OVER (ORDER BY d) AS prev_date FROM runs)
SELECT x.change_date, p.status AS from_status, c.status AS to_status, count(*) AS n_issues
FROM pairs x JOIN good c ON c.snapshot_date = x.change_date
JOIN good p ON p.snapshot_date = x.prev_date AND p.issue_id = c.issue_id
WHERE c.status IS DISTINCT FROM p.status
GROUP BY ALL
