-- Latest whole status row of every complaint key.
SELECT unique_key, status, status_change_date, changed_by, note
FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY status_change_date DESC NULLS LAST, status DESC NULLS LAST, changed_by DESC NULLS LAST, note DESC NULLS LAST) AS rn FROM complaint_status) WHERE rn = 1
