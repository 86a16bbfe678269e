-- Vanished roadmap items beside the new items of the same area and day with the most similar titles.
WITH history AS (
    SELECT title, area, fetch_timestamp FROM roadmap_raw
    UNION ALL SELECT title, area, fetch_timestamp FROM roadmap_weekly),
runs AS (
    SELECT CAST(fetch_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, max(fetch_timestamp) AS ts FROM history GROUP BY 1),
pairs AS (SELECT d AS change_date, lag(d) OVER (ORDER BY d) AS prev_date FROM runs),
items AS (
    SELECT DISTINCT d, title, area,
           list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM history JOIN runs ON fetch_timestamp = ts WHERE title IS NOT NULL),
removed AS (
    SELECT p.change_date, i.* FROM items i JOIN pairs p ON i.d = p.prev_date
    WHERE NOT EXISTS (SELECT 1 FROM items x WHERE x.d = p.change_date AND x.title = i.title
                      AND x.area IS NOT DISTINCT FROM i.area)),
added AS (
    SELECT p.change_date, i.* FROM items i JOIN pairs p ON i.d = p.change_date
    WHERE p.prev_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM items x WHERE x.d = p.prev_date AND x.title = i.title
                      AND x.area IS NOT DISTINCT FROM i.area)),
alike AS (
    SELECT r.change_date, r.area, r.title AS old_title, a.title AS new_title,
           len(list_intersect(r.words, a.words)) / len(list_distinct(r.words || a.words)) AS similarity
    FROM removed r JOIN added a ON r.change_date = a.change_date AND r.area IS NOT DISTINCT FROM a.area
    WHERE len(list_intersect(r.words, a.words)) > 0)
SELECT * FROM alike
QUALIFY similarity = max(similarity) OVER (PARTITION BY change_date, area, old_title)
