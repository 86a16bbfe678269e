-- Landed documents from unknown sources or with a url other than the catalog's.
WITH docs AS (SELECT DISTINCT doc_id, source_id, url FROM landed_docs)
SELECT d.doc_id, d.source_id, d.url, w.url AS catalog_url,
       CASE WHEN w.source_id IS NULL THEN 'unknown_source'
            WHEN regexp_replace(lower(d.url), '/$', '') = regexp_replace(lower(w.url), '/$', '') THEN 'url_variant'
            ELSE 'url_differs' END AS kind
FROM docs d LEFT JOIN watch_sources w ON d.source_id = w.source_id
WHERE w.source_id IS NULL OR d.url IS DISTINCT FROM w.url
