-- Per roadmap item: usable snapshots, deadline moves between them, first and last deadline.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM roadmap_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, x.* FROM roadmap_raw x JOIN runs r ON x.fetch_timestamp = r.ts),
stats AS (
    SELECT snapshot_date, title, area,
           count(DISTINCT deadline) + max(CASE WHEN deadline IS NULL THEN 1 ELSE 0 END) AS nv
    FROM snap GROUP BY ALL),
good AS (
    SELECT DISTINCT s.* FROM snap s JOIN stats t
      ON s.snapshot_date = t.snapshot_date AND s.title IS NOT DISTINCT FROM t.title AND s.area = t.area
    WHERE t.nv = 1),
seq AS (
    SELECT title, area, snapshot_date, deadline,
           lag(deadline) OVER w AS prev_deadline, row_number() OVER w AS k
    FROM good WINDOW w AS (PARTITION BY title, area ORDER BY snapshot_date))
SELECT title, area, count(*) AS n_snapshots,
       sum(CASE WHEN k > 1 AND deadline IS DISTINCT FROM prev_deadline THEN 1 ELSE 0 END) AS n_moves,
       arg_min_null(deadline, snapshot_date) AS first_deadline, arg_max_null(deadline, snapshot_date) AS last_deadline
FROM seq GROUP BY title, area
