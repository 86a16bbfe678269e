-- Per UTC day of event time: distinct events, events over an hour late, worst delay in seconds.
WITH e AS (SELECT DISTINCT * FROM file_events)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_events,
       count(CASE WHEN epoch_us(ingestion_time) - epoch_us(event_time) > 3600000000 THEN 1 END) AS n_late,
       max((epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6) AS max_delay_s
FROM e GROUP BY 1
