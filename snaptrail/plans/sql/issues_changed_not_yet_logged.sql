-- CHANGED issues of 2024-03-19 whose id the stored log lacks for that day.
WITH runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts
    FROM issues_raw GROUP BY 1),
snap AS (
    SELECT r.d AS snapshot_date, i.* FROM issues_raw i JOIN runs r ON i.fetch_timestamp = r.ts),
stats AS (
    SELECT snapshot_date, issue_id,
           count(DISTINCT (issue_published_date, status, fixed_date, title, description, url, product_name)) AS nv
    FROM snap WHERE issue_id IS NOT NULL GROUP BY ALL),
good AS (
    SELECT DISTINCT s.* FROM snap s JOIN stats t USING (snapshot_date, issue_id) WHERE t.nv = 1)
SELECT c.issue_id, c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url,
       c.product_name, c.item_index, c.fetch_timestamp
FROM good c JOIN good p USING (issue_id)
WHERE c.snapshot_date = DATE '2024-03-19'
  AND p.snapshot_date = (SELECT max(d) FROM runs WHERE d < DATE '2024-03-19')
  AND (c.issue_published_date, c.status, c.fixed_date, c.title, c.description, c.url, c.product_name)
      IS DISTINCT FROM
      (p.issue_published_date, p.status, p.fixed_date, p.title, p.description, p.url, p.product_name)
  AND c.issue_id NOT IN (SELECT issue_id FROM issue_changes
                         WHERE change_date = DATE '2024-03-19' AND issue_id IS NOT NULL)
