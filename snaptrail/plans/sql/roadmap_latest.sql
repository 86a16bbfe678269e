-- The roadmap of the latest run, by area then title.
SELECT title, deadline, area, fetch_timestamp FROM roadmap_raw
WHERE fetch_timestamp = (SELECT max(fetch_timestamp) FROM roadmap_raw)
ORDER BY area, title NULLS FIRST
