-- Landed documents beside the catalogued source with the same url.
WITH docs AS (SELECT DISTINCT doc_id, url, http_status, fetch_timestamp FROM landed_docs)
SELECT d.doc_id, w.source_id, w.dataset, w.area, w.enabled, d.http_status, d.fetch_timestamp
FROM docs d JOIN watch_sources w ON d.url = w.url
