-- Every workspace and day with logged changes, with the first marker event that names that day.
WITH markers AS (
    SELECT split_part(ltrim(subject, '/'), '/', 1) AS workspace,
           substr(subject, instr(subject, '/Files/trigger_blobs/') + 21) AS marker, event_time, ingestion_time
    FROM file_events
    WHERE event_type = 'Storage.FileCreated' AND contains(data.api, 'CreateFile')
      AND contains(subject, '/Files/trigger_blobs/')),
days AS (
    SELECT 'known_issues' AS dataset, change_date, count(*) AS n_changes FROM issue_changes GROUP BY 2
    UNION ALL SELECT 'roadmap', change_date, count(*) FROM roadmap_changes GROUP BY 2)
SELECT w.workspace, d.dataset, d.change_date, d.n_changes, count(m.marker) > 0 AS alerted,
       min(m.event_time) AS first_event_time, min(m.ingestion_time) AS first_ingestion_time
FROM (SELECT DISTINCT workspace FROM markers) w CROSS JOIN days d
LEFT JOIN markers m ON m.workspace = w.workspace AND m.marker = d.dataset || '/' || CAST(d.change_date AS VARCHAR)
WHERE d.change_date IS NOT NULL
GROUP BY ALL
