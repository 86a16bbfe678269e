-- The issues list as last fetched at or before 2024-03-17 12:00 UTC, as stored.
SELECT issue_id, issue_published_date, status, fixed_date, title, description, url, product_name, item_index, fetch_timestamp FROM issues_raw
WHERE fetch_timestamp = (SELECT max(fetch_timestamp) FROM issues_raw
                         WHERE fetch_timestamp <= TIMESTAMPTZ '2024-03-17 12:00:00+00')
