-- 2024-03-05 roadmap NEW and DELETED rows matched on (title, area, deadline) with plain equality, repeats kept.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM roadmap_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, x.* FROM roadmap_raw x JOIN runs r ON x.fetch_timestamp = r.ts)
SELECT c.title, c.deadline, c.area, c.fetch_timestamp, 'NEW' AS change, DATE '2024-03-05' AS change_date
FROM snap c WHERE c.snapshot_date = DATE '2024-03-05'
  AND NOT EXISTS (SELECT 1 FROM snap p WHERE p.snapshot_date = (SELECT max(d) FROM runs WHERE d < DATE '2024-03-05')
                  AND p.title = c.title AND p.area = c.area AND p.deadline = c.deadline)
UNION ALL
SELECT p.title, p.deadline, p.area, p.fetch_timestamp, 'DELETED', DATE '2024-03-05'
FROM snap p WHERE p.snapshot_date = (SELECT max(d) FROM runs WHERE d < DATE '2024-03-05')
  AND NOT EXISTS (SELECT 1 FROM snap c WHERE c.snapshot_date = DATE '2024-03-05'
                  AND p.title = c.title AND p.area = c.area AND p.deadline = c.deadline)
