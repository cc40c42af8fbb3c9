-- Distinct rows of the status history.
SELECT DISTINCT unique_key, status, status_change_date, changed_by, note FROM complaint_status
