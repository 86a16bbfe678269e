-- One row per compared column whose value differs between a last-day change and the snapshot before.
WITH last_day AS (SELECT max(change_date) AS d FROM issue_changes),
logged AS (SELECT * FROM issue_changes WHERE change_date = (SELECT d FROM last_day)),
prev AS (
    SELECT * FROM issues_raw
    WHERE fetch_timestamp = (SELECT max(fetch_timestamp) FROM issues_raw
                             WHERE CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) < (SELECT d FROM last_day))),
pairs AS (
    SELECT n.change, n.change_date,
           n.issue_id AS issue_id_new, o.issue_id AS issue_id_old,
           n.issue_published_date AS issue_published_date_new, o.issue_published_date AS issue_published_date_old,
           n.status AS status_new, o.status AS status_old,
           n.fixed_date AS fixed_date_new, o.fixed_date AS fixed_date_old,
           n.title AS title_new, o.title AS title_old,
           n.description AS description_new, o.description AS description_old,
           n.url AS url_new, o.url AS url_old,
           n.product_name AS product_name_new, o.product_name AS product_name_old,
           n.item_index AS item_index_new, o.item_index AS item_index_old
    FROM logged n LEFT JOIN prev o ON n.issue_id = o.issue_id),
uniq AS (SELECT DISTINCT * FROM pairs),
cells AS (
    SELECT issue_id_new AS issue_id, change, change_date, 'issue_published_date' AS column_name,
           strftime(issue_published_date_old, '%Y-%m-%d') AS old_value, strftime(issue_published_date_new, '%Y-%m-%d') AS new_value FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'status', status_old, status_new FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'fixed_date',
           strftime(fixed_date_old, '%Y-%m-%d'), strftime(fixed_date_new, '%Y-%m-%d') FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'title', title_old, title_new FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'description', description_old, description_new FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'url', url_old, url_new FROM uniq
    UNION ALL SELECT issue_id_new, change, change_date, 'product_name', product_name_old, product_name_new FROM uniq)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
