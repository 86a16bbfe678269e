-- The issues list of the latest run, as stored.
SELECT issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, item_index, fetch_timestamp FROM issues_raw
WHERE fetch_timestamp = (SELECT max(fetch_timestamp) FROM issues_raw)
ORDER BY issue_id DESC NULLS LAST
