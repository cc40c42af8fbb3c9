-- Status keys without a complaint.
SELECT unique_key, count(*) AS n_rows, max(status_change_date) AS last_change FROM complaint_status s
WHERE NOT EXISTS (SELECT 1 FROM complaints c WHERE c.unique_key = s.unique_key)
GROUP BY unique_key
