-- Multiset difference between the next matched load and the current target.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM shipping_trips) t WHERE rn = 1 AND EXISTS (
             SELECT 1 FROM trip_manifests m WHERE m.trip_id IS NOT DISTINCT FROM t.trip_id
             AND m.shipper_id IS NOT DISTINCT FROM t.shipper_id)),
     n AS (SELECT trip_id, shipper_id, start_station_id, start_station_name, count(*) AS c FROM l GROUP BY ALL),
     o AS (SELECT trip_id, shipper_id, start_station_id, start_station_name, count(*) AS c FROM trip_join_target GROUP BY ALL),
     d AS (SELECT COALESCE(n.trip_id, o.trip_id) AS trip_id, COALESCE(n.shipper_id, o.shipper_id) AS shipper_id,
                  COALESCE(n.start_station_id, o.start_station_id) AS start_station_id,
                  COALESCE(n.start_station_name, o.start_station_name) AS start_station_name,
                  COALESCE(n.c, 0) - COALESCE(o.c, 0) AS delta
           FROM n FULL JOIN o ON n.trip_id IS NOT DISTINCT FROM o.trip_id AND n.shipper_id IS NOT DISTINCT FROM o.shipper_id
             AND n.start_station_id IS NOT DISTINCT FROM o.start_station_id
             AND n.start_station_name IS NOT DISTINCT FROM o.start_station_name)
SELECT CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change, trip_id, shipper_id,
       start_station_id, start_station_name, CAST(abs(delta) AS BIGINT) AS n
FROM d WHERE delta <> 0
