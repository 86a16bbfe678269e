-- Every distinct roadmap deadline text with the quarter and year it names and its row count.
SELECT deadline,
       CAST(NULLIF(regexp_extract(deadline, '(?i)q([1-4])[\s\x{00A0}\x0B]+([0-9]{4})', 1), '') AS INTEGER) AS quarter,
       CAST(NULLIF(regexp_extract(deadline, '(?i)q([1-4])[\s\x{00A0}\x0B]+([0-9]{4})', 2), '') AS INTEGER) AS year,
       count(*) AS n_rows
FROM roadmap_raw GROUP BY deadline
