-- Distinct roadmap rows of the snapshot before 2024-03-05 whose (title, area, deadline) is gone.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM roadmap_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, x.* FROM roadmap_raw x JOIN runs r ON x.fetch_timestamp = r.ts)
SELECT DISTINCT p.title, p.deadline, p.area, p.fetch_timestamp FROM snap p
WHERE p.snapshot_date = (SELECT max(d) FROM runs WHERE d < DATE '2024-03-05')
  AND NOT EXISTS (SELECT 1 FROM snap c WHERE c.snapshot_date = DATE '2024-03-05'
                  AND p.title IS NOT DISTINCT FROM c.title AND p.area IS NOT DISTINCT FROM c.area
                  AND p.deadline IS NOT DISTINCT FROM c.deadline)
