-- Marker files created under the trigger folder, each event once.
SELECT DISTINCT event_id, regexp_extract(subject, '/Files/trigger_blobs/([^/]*)', 1) AS dataset,
       regexp_extract(subject, '([^/]*)$', 1) AS marker, subject, event_time, ingestion_time
FROM file_events
WHERE event_type = 'Storage.FileCreated' AND data.api LIKE '%CreateFile%'
  AND contains(subject, '/Files/trigger_blobs/')
