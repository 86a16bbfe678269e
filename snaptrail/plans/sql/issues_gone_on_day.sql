-- Distinct rows of the snapshot before 2024-03-19 whose issue id is absent on 2024-03-19.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts)
SELECT DISTINCT issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, item_index, fetch_timestamp FROM snap
WHERE snapshot_date = (SELECT max(d) FROM runs WHERE d < DATE '2024-03-19') AND issue_id IS NOT NULL
  AND issue_id NOT IN (SELECT issue_id FROM snap WHERE issue_id IS NOT NULL
                       AND snapshot_date = DATE '2024-03-19')
