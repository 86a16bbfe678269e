-- One row per issue id over the whole history, each column its own minimum.
SELECT issue_id, min(issue_published_date) AS issue_published_date, min(status) AS status,
       min(fixed_date) AS fixed_date, min(title) AS title, min(description) AS description,
       min(url) AS url, min(product_name) AS product_name, min(item_index) AS item_index,
       min(fetch_timestamp) AS fetch_timestamp
FROM issues_raw WHERE issue_id IS NOT NULL GROUP BY issue_id
