-- Every complaint key of either table with its type and current status.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY status_change_date DESC NULLS LAST, status DESC NULLS LAST, changed_by DESC NULLS LAST, note DESC NULLS LAST) AS rn FROM complaint_status) WHERE rn = 1)
SELECT COALESCE(c.unique_key, s.unique_key) AS unique_key, c.unique_key IS NOT NULL AS has_complaint,
       s.unique_key IS NOT NULL AS has_status, c.complaint_type, s.status, s.status_change_date
FROM complaints c FULL JOIN s ON c.unique_key = s.unique_key
