-- The 500 most recently published issues of the latest run, per-id minima, ranked.
WITH latest AS (
    SELECT * FROM issues_raw WHERE issue_id IS NOT NULL
      AND fetch_timestamp = (SELECT max(fetch_timestamp) FROM issues_raw)),
collapsed AS (
    SELECT issue_id, min(issue_published_date) AS issue_published_date, min(status) AS status,
           min(fixed_date) AS fixed_date, min(title) AS title, min(description) AS description,
           min(url) AS url, min(product_name) AS product_name, min(item_index) AS item_index,
           min(fetch_timestamp) AS fetch_timestamp
    FROM latest GROUP BY issue_id)
SELECT CAST(row_number() OVER (ORDER BY issue_published_date DESC NULLS LAST, issue_id) AS INTEGER) AS rank, *
FROM collapsed
ORDER BY rank
LIMIT 500
