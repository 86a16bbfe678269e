-- The issues change log, newest change day first.
SELECT * FROM issue_changes ORDER BY change_date DESC
