-- Per watched source, each run of consecutive failed fetches with its span, size and recovery time.
WITH docs AS (
    SELECT DISTINCT doc_id, source_id, dataset, fetch_timestamp,
           coalesce(http_status = 200 AND body IS NOT NULL AND regexp_matches(body, '\S'), false) AS ok
    FROM landed_docs),
marked AS (
    SELECT *, row_number() OVER w AS n, sum(CAST(ok AS INTEGER)) OVER w AS ok_before
    FROM docs WINDOW w AS (PARTITION BY source_id ORDER BY fetch_timestamp, doc_id)),
streaks AS (
    SELECT source_id, dataset, min(fetch_timestamp) AS failed_from, max(fetch_timestamp) AS failed_to,
           count(*) AS n_failed, max(n) AS last_n
    FROM marked WHERE NOT ok GROUP BY source_id, dataset, ok_before)
SELECT s.source_id, s.dataset, s.failed_from, s.failed_to, s.n_failed, m.fetch_timestamp AS recovered_at
FROM streaks s LEFT JOIN marked m ON m.source_id = s.source_id AND m.n = s.last_n + 1
