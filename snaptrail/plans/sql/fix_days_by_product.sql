-- Days from publication to fix of fixed issues in the latest run, per product.
WITH latest AS (
    SELECT DISTINCT * FROM issues_raw WHERE fetch_timestamp = (SELECT max(fetch_timestamp) FROM issues_raw))
SELECT product_name, count(*) AS n_fixed,
       avg(fixed_date - issue_published_date) AS avg_fix_days,
       CAST(min(fixed_date - issue_published_date) AS INTEGER) AS min_fix_days,
       CAST(max(fixed_date - issue_published_date) AS INTEGER) AS max_fix_days
FROM latest
WHERE status = 'Fixed' AND fixed_date IS NOT NULL AND issue_published_date IS NOT NULL
GROUP BY product_name
