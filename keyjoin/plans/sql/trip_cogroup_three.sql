-- Row counts per trip key in trips, manifests and the load target.
WITH u AS (SELECT trip_id, shipper_id, 0 AS side FROM shipping_trips
           UNION ALL SELECT trip_id, shipper_id, 1 FROM trip_manifests
           UNION ALL SELECT trip_id, shipper_id, 2 FROM trip_join_target)
SELECT trip_id, shipper_id, count(*) FILTER (WHERE side = 0) AS n_trips,
       count(*) FILTER (WHERE side = 1) AS n_manifests, count(*) FILTER (WHERE side = 2) AS n_target
FROM u GROUP BY trip_id, shipper_id
