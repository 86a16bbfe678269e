-- Every logged issue change of the last day that had any.
SELECT * FROM issue_changes WHERE change_date = (SELECT max(change_date) FROM issue_changes)
