-- Validity intervals of each roadmap item's deadline over consecutive snapshot days.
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
idx AS (SELECT d, row_number() OVER (ORDER BY d) AS i, lead(d) OVER (ORDER BY d) AS next_d FROM runs),
seq AS (
    SELECT g.title, g.area, g.snapshot_date, g.deadline, x.i, x.next_d,
           CASE WHEN lag(x.i) OVER w = x.i - 1 AND lag(g.deadline) OVER w IS NOT DISTINCT FROM g.deadline
                THEN 0 ELSE 1 END AS starts
    FROM good g JOIN idx x ON g.snapshot_date = x.d
    WINDOW w AS (PARTITION BY g.title, g.area ORDER BY x.i)),
grp AS (SELECT *, sum(starts) OVER (PARTITION BY title, area ORDER BY i) AS v FROM seq)
SELECT title, area, min(snapshot_date) AS valid_from, arg_max_null(next_d, i) AS valid_to, any_value(deadline) AS deadline
FROM grp GROUP BY title, area, v
