-- Trips named by complaints of which another one was created within 30 days.
SELECT a.trip_id, a.shipper_id, count(*) AS n_complaints,
       min(a.created_date) AS first_created, max(a.created_date) AS last_created
FROM complaints a
WHERE EXISTS (SELECT 1 FROM complaints b
              WHERE b.trip_id = a.trip_id AND b.shipper_id IS NOT DISTINCT FROM a.shipper_id
                AND b.unique_key <> a.unique_key
                AND b.created_date BETWEEN a.created_date - INTERVAL 720 HOUR AND a.created_date + INTERVAL 720 HOUR)
GROUP BY a.trip_id, a.shipper_id
