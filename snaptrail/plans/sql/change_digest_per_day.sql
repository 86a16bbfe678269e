-- Per dataset and change day: changes by label and the three alphabetically first changed titles.
WITH both_logs AS (
    SELECT 'known_issues' AS dataset, change_date, change, title FROM issue_changes
    UNION ALL SELECT 'roadmap', change_date, change, title FROM roadmap_changes),
counts AS (
    SELECT dataset, change_date,
           count(CASE WHEN change = 'NEW' THEN 1 END) AS n_new,
           count(CASE WHEN change = 'DELETED' THEN 1 END) AS n_deleted,
           count(CASE WHEN change = 'CHANGED' THEN 1 END) AS n_changed
    FROM both_logs GROUP BY ALL),
titles AS (
    SELECT dataset, change_date, list_slice(list(DISTINCT title ORDER BY title), 1, 3) AS examples
    FROM both_logs WHERE title IS NOT NULL GROUP BY ALL)
SELECT c.dataset, c.change_date, c.n_new, c.n_deleted, c.n_changed, coalesce(t.examples, []) AS examples
FROM counts c LEFT JOIN titles t USING (dataset, change_date)
