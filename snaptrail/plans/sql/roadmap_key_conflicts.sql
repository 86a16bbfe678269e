-- Per daily snapshot, roadmap items listed with two or more distinct deadlines.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM roadmap_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, x.* FROM roadmap_raw x JOIN runs r ON x.fetch_timestamp = r.ts)
SELECT snapshot_date, title, area, count(*) AS n_rows,
       count(DISTINCT deadline) + max(CASE WHEN deadline IS NULL THEN 1 ELSE 0 END) AS n_deadlines
FROM snap GROUP BY ALL HAVING n_deadlines > 1
