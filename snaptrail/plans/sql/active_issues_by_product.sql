-- Per snapshot day and product: distinct active issue ids and active rows.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts)
SELECT snapshot_date, product_name, count(DISTINCT issue_id) AS n_active, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM snap) WHERE status = 'Active' GROUP BY ALL
