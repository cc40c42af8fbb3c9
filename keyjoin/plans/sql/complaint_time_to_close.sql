-- Hours from creation to first closing.
WITH f AS (SELECT unique_key, min(status_change_date) AS first_closed_at FROM complaint_status
           WHERE lower(trim(status, ' ')) = 'closed' AND status_change_date IS NOT NULL GROUP BY unique_key)
SELECT c.unique_key, c.created_date, f.first_closed_at,
       (epoch_us(f.first_closed_at) - epoch_us(c.created_date)) / 3600000000.0 AS hours_to_close
FROM complaints c JOIN f ON f.unique_key = c.unique_key
