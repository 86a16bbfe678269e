-- The whole issues change log rebuilt from the history: every snapshot day against the previous one.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
pairs AS (SELECT d AS change_date, lag(d) OVER (ORDER BY d) AS prev_date FROM runs),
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
cur AS (SELECT g.*, p.change_date FROM good g JOIN pairs p ON g.snapshot_date = p.change_date),
prev AS (SELECT g.*, p.change_date FROM good g JOIN pairs p ON g.snapshot_date = p.prev_date),
any_prev AS (SELECT DISTINCT p.change_date, s.issue_id FROM snap s JOIN pairs p ON s.snapshot_date = p.prev_date),
any_cur AS (SELECT DISTINCT p.change_date, s.issue_id FROM snap s JOIN pairs p ON s.snapshot_date = p.change_date)
SELECT c.issue_id, c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url,
       c.product_name, c.item_index, c.fetch_timestamp, 'NEW' AS change, c.change_date
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM any_prev a WHERE a.change_date = c.change_date AND a.issue_id = c.issue_id)
UNION ALL
SELECT p.issue_id, p.issue_published_date, p.status, p.fixed_date, p.title, p.description, p.url,
       p.product_name, p.item_index, p.fetch_timestamp, 'DELETED', p.change_date
FROM prev p
WHERE NOT EXISTS (SELECT 1 FROM any_cur a WHERE a.change_date = p.change_date AND a.issue_id = p.issue_id)
UNION ALL
SELECT c.issue_id, c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url,
       c.product_name, c.item_index, c.fetch_timestamp, 'CHANGED', c.change_date
FROM cur c JOIN prev p ON c.change_date = p.change_date AND c.issue_id = p.issue_id
WHERE (c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url, c.product_name)
      IS DISTINCT FROM
      (p.issue_published_date, p.status, p.fixed_date, p.title, p.description, p.url, p.product_name)
