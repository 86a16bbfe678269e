-- Validity intervals of each issue's compared values over consecutive snapshot days.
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
    SELECT DISTINCT s.* EXCLUDE (item_index, fetch_timestamp) FROM snap s JOIN stats t USING (snapshot_date, issue_id)
    WHERE t.nv = 1),
idx AS (SELECT d, row_number() OVER (ORDER BY d) AS i, lead(d) OVER (ORDER BY d) AS next_d FROM runs),
seq AS (
    SELECT g.*, x.i, x.next_d,
           CASE WHEN lag(x.i) OVER w = x.i - 1
                 AND (lag(g.issue_published_date) OVER w, lag(g.status) OVER w, lag(g.fixed_date) OVER w,
                      lag(g.title) OVER w, lag(g.description) OVER w, lag(g.url) OVER w, lag(g.product_name) OVER w)
                     IS NOT DISTINCT FROM
                     (g.issue_published_date, g.status, g.fixed_date, g.title, g.description, g.url, g.product_name)
                THEN 0 ELSE 1 END AS starts
    FROM good g JOIN idx x ON g.snapshot_date = x.d
    WINDOW w AS (PARTITION BY g.issue_id ORDER BY x.i)),
grp AS (SELECT *, sum(starts) OVER (PARTITION BY issue_id ORDER BY i) AS v FROM seq)
SELECT issue_id, min(snapshot_date) AS valid_from, arg_max_null(next_d, i) AS valid_to,
       any_value(issue_published_date) AS issue_published_date, any_value(status) AS status,
       any_value(fixed_date) AS fixed_date, any_value(title) AS title, any_value(description) AS description,
       any_value(url) AS url, any_value(product_name) AS product_name
FROM grp GROUP BY issue_id, v
