-- Per change day, roadmap area and label: how many items changed.
SELECT change_date, area, change, count(*) AS n_items FROM (
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM roadmap_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, x.* FROM roadmap_raw x JOIN runs r ON x.fetch_timestamp = r.ts),
pairs AS (SELECT d AS change_date, lag(d) OVER (ORDER BY d) AS prev_date FROM runs),
stats AS (
    SELECT snapshot_date, title, area,
           count(DISTINCT deadline) + max(CASE WHEN deadline IS NULL THEN 1 ELSE 0 END) AS nv
    FROM snap GROUP BY ALL),
good AS (
    SELECT DISTINCT s.* FROM snap s JOIN stats t
      ON s.snapshot_date = t.snapshot_date AND s.title IS NOT DISTINCT FROM t.title AND s.area = t.area
    WHERE t.nv = 1),
cur AS (SELECT g.*, p.change_date FROM good g JOIN pairs p ON g.snapshot_date = p.change_date),
prev AS (SELECT g.*, p.change_date FROM good g JOIN pairs p ON g.snapshot_date = p.prev_date)
SELECT c.title, c.deadline, c.area, c.fetch_timestamp, 'NEW' AS change, c.change_date FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM snap s JOIN pairs p ON s.snapshot_date = p.prev_date
                  WHERE p.change_date = c.change_date AND s.title IS NOT DISTINCT FROM c.title AND s.area = c.area)
UNION ALL
SELECT p.title, p.deadline, p.area, p.fetch_timestamp, 'DELETED', p.change_date FROM prev p
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.snapshot_date = p.change_date
                  AND s.title IS NOT DISTINCT FROM p.title AND s.area = p.area)
UNION ALL
SELECT c.title, c.deadline, c.area, c.fetch_timestamp, 'CHANGED', c.change_date
FROM cur c JOIN prev p ON c.change_date = p.change_date AND c.title IS NOT DISTINCT FROM p.title AND c.area = p.area
WHERE c.deadline IS DISTINCT FROM p.deadline
) GROUP BY ALL
