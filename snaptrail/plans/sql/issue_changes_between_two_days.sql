-- Issues changed between the 2024-03-01 and 2024-04-14 snapshots, skipping the days between.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT DISTINCT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts
    WHERE i.issue_id IS NOT NULL),
stats AS (
    SELECT snapshot_date, issue_id,
           count(DISTINCT (issue_published_date, status, fixed_date, title, description, url, product_name)) AS nv
    FROM snap GROUP BY ALL),
good AS (
    SELECT s.* FROM snap s JOIN stats t USING (snapshot_date, issue_id) WHERE t.nv = 1
    QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, s.issue_id ORDER BY s.item_index) = 1),
cur AS (SELECT * FROM good WHERE snapshot_date = DATE '2024-04-14'),
prev AS (SELECT * FROM good WHERE snapshot_date = DATE '2024-03-01'),
any_cur AS (SELECT DISTINCT issue_id FROM snap WHERE snapshot_date = DATE '2024-04-14'),
any_prev AS (SELECT DISTINCT issue_id FROM snap WHERE snapshot_date = DATE '2024-03-01')
SELECT c.issue_id, c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url,
       c.product_name, c.item_index, c.fetch_timestamp, 'NEW' AS change, DATE '2024-04-14' AS change_date
FROM cur c WHERE c.issue_id NOT IN (SELECT issue_id FROM any_prev)
UNION ALL
SELECT p.issue_id, p.issue_published_date, p.status, p.fixed_date, p.title, p.description, p.url,
       p.product_name, p.item_index, p.fetch_timestamp, 'DELETED', DATE '2024-04-14'
FROM prev p WHERE p.issue_id NOT IN (SELECT issue_id FROM any_cur)
UNION ALL
SELECT c.issue_id, c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url,
       c.product_name, c.item_index, c.fetch_timestamp, 'CHANGED', DATE '2024-04-14'
FROM cur c JOIN prev p USING (issue_id)
WHERE (c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url, c.product_name)
      IS DISTINCT FROM
      (p.issue_published_date, p.status, p.fixed_date, p.title, p.description, p.url, p.product_name)
