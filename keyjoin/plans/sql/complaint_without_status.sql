-- Complaints without any status row.
SELECT unique_key, created_date, complaint_type FROM complaints c
WHERE NOT EXISTS (SELECT 1 FROM complaint_status s WHERE s.unique_key = c.unique_key)
