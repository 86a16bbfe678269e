-- Every calendar day of both histories: runs, rows of the day's last run, and the previous day with a run.
WITH h AS (
    SELECT 'known_issues' AS dataset, fetch_timestamp FROM issues_raw
    UNION ALL SELECT 'roadmap', fetch_timestamp FROM roadmap_raw),
runs AS (
    SELECT dataset, CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d,
           count(DISTINCT fetch_timestamp) AS n_runs, max(fetch_timestamp) AS ts
    FROM h GROUP BY ALL),
sizes AS (
    SELECT r.dataset, r.d, count(*) AS n_rows FROM h JOIN runs r ON h.dataset = r.dataset AND h.fetch_timestamp = r.ts
    GROUP BY ALL),
cal AS (
    SELECT dataset, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
    FROM runs GROUP BY dataset)
SELECT c.dataset, c.day, coalesce(r.n_runs, 0) AS n_runs, coalesce(s.n_rows, 0) AS n_rows,
       (SELECT max(d) FROM runs r2 WHERE r2.dataset = c.dataset AND r2.d < c.day) AS previous_date
FROM cal c LEFT JOIN runs r ON r.dataset = c.dataset AND r.d = c.day
LEFT JOIN sizes s ON s.dataset = c.dataset AND s.d = c.day
