-- The most changed issue: each stretch of days that listed one of its versions, and its distinct log rows.
WITH chosen AS (
    SELECT issue_id FROM (SELECT DISTINCT issue_id, issue_published_date, status, fixed_date, title, description, url, product_name
                          FROM issue_changes WHERE issue_id IS NOT NULL)
    GROUP BY 1 ORDER BY count(*) DESC, issue_id LIMIT 1),
days AS (
    SELECT d, dense_rank() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM issues_raw)),
listed AS (
    SELECT DISTINCT issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, d, i
    FROM issues_raw JOIN chosen USING (issue_id)
    JOIN days ON d = CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE)),
numbered AS (
    SELECT *, i - row_number() OVER (PARTITION BY issue_published_date, status, fixed_date, title, description, url, product_name ORDER BY i) AS stretch
    FROM listed)
SELECT issue_id, 'history' AS source, min(d) AS first_day, max(d) AS last_day, CAST(NULL AS VARCHAR) AS change,
       issue_published_date, status, fixed_date, title, description, url, product_name
FROM numbered GROUP BY issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, stretch
UNION ALL
SELECT DISTINCT issue_id, 'log', change_date, change_date, change, issue_published_date, status, fixed_date, title, description, url, product_name
FROM issue_changes JOIN chosen USING (issue_id)
