-- Each change of the last logged day beside the issue's row in the snapshot before that day.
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
    FROM logged n LEFT JOIN prev o ON n.issue_id = o.issue_id)
SELECT * FROM pairs ORDER BY issue_id_old ASC NULLS FIRST
