-- Per daily snapshot, issue ids with two or more distinct compared tuples.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts)
SELECT snapshot_date, issue_id, count(*) AS n_rows,
       count(DISTINCT (issue_published_date, status, fixed_date, title, description, url, product_name)) AS n_variants
FROM snap WHERE issue_id IS NOT NULL GROUP BY ALL HAVING n_variants > 1
