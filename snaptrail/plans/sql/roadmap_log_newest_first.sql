-- The roadmap change log: newest day first, then title (NULL first), then label descending.
SELECT * FROM roadmap_changes ORDER BY change_date DESC, title ASC NULLS FIRST, change DESC
