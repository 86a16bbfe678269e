-- Logged changes per dataset and day, repeats included.
SELECT 'known_issues' AS dataset, change_date, count(*) AS n_changes FROM issue_changes GROUP BY ALL
UNION ALL
SELECT 'roadmap', change_date, count(*) FROM roadmap_changes GROUP BY ALL
