-- Per catalogued source: fetches, good fetches, last fetch, last good fetch, whether the last one failed.
WITH docs AS (
    SELECT DISTINCT doc_id, source_id, fetch_timestamp,
           http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AS ok
    FROM landed_docs),
per AS (
    SELECT source_id, count(*) AS n_fetches, count(CASE WHEN ok THEN 1 END) AS n_ok,
           max(fetch_timestamp) AS last_fetch, max(CASE WHEN ok THEN fetch_timestamp END) AS last_ok,
           NOT arg_max_null(ok, fetch_timestamp) AS failing_now
    FROM docs GROUP BY source_id)
SELECT w.source_id, w.dataset, coalesce(p.n_fetches, 0) AS n_fetches, coalesce(p.n_ok, 0) AS n_ok,
       p.last_fetch, p.last_ok, p.failing_now
FROM watch_sources w LEFT JOIN per p USING (source_id)
