-- Events per workspace, UTC hour and API, each event once.
WITH e AS (SELECT DISTINCT * FROM file_events)
SELECT split_part(subject, '/', 2) AS workspace,
       date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start,
       data.api AS api, count(*) AS n_events
FROM e GROUP BY ALL
