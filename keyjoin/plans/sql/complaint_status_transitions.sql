-- Consecutive pairs of distinct dated status changes per complaint.
WITH d AS (SELECT DISTINCT unique_key, status, status_change_date FROM complaint_status WHERE status_change_date IS NOT NULL),
     o AS (SELECT *, row_number() OVER w AS seq, lead(status) OVER w AS to_status, lead(status_change_date) OVER w AS to_time
           FROM d WINDOW w AS (PARTITION BY unique_key ORDER BY status_change_date ASC, status ASC NULLS FIRST))
SELECT unique_key, CAST(seq AS INTEGER) AS seq, status AS from_status, status_change_date AS from_time, to_status, to_time
FROM o WHERE to_time IS NOT NULL
