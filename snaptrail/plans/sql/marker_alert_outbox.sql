-- One alert per marker creation and enabled rule whose needle occurs in the subject.
WITH m AS (
    SELECT DISTINCT event_id, subject, ingestion_time FROM file_events
    WHERE event_type = 'Storage.FileCreated' AND data.api LIKE '%CreateFile%'
      AND contains(subject, '/Files/trigger_blobs/'))
SELECT m.event_id, r.rule_name, m.subject, m.ingestion_time, r.subject_line, r.headline
FROM m JOIN alert_rules r ON r.enabled AND contains(m.subject, r.needle)
