-- One snapshot per UTC day (the day's last run), exact repeats once.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts)
SELECT DISTINCT snapshot_date, issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, item_index, fetch_timestamp FROM snap
