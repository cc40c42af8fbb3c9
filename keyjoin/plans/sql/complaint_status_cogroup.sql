-- Complaint type and sorted status history per complaint key.
WITH k AS (SELECT unique_key FROM complaints UNION SELECT unique_key FROM complaint_status),
     h AS (SELECT unique_key, list({'status_change_date': status_change_date, 'status': status}
                 ORDER BY status_change_date ASC NULLS FIRST, status ASC NULLS FIRST) AS history
           FROM complaint_status GROUP BY unique_key)
SELECT k.unique_key, c.complaint_type, COALESCE(h.history, []) AS history
FROM k LEFT JOIN complaints c ON c.unique_key = k.unique_key LEFT JOIN h ON h.unique_key = k.unique_key
