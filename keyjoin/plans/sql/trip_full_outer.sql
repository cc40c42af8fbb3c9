-- Survivor stations of both sides, FULL join on the null-safe trip key.
WITH l AS (SELECT trip_id, shipper_id, start_station_id, start_station_name, TRUE AS present
           FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM shipping_trips) WHERE rn = 1),
     r AS (SELECT trip_id, shipper_id, start_station_id, start_station_name, TRUE AS present
           FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY reported_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM trip_manifests) WHERE rn = 1)
SELECT CASE WHEN l.present THEN l.trip_id ELSE r.trip_id END AS trip_id,
       CASE WHEN l.present THEN l.shipper_id ELSE r.shipper_id END AS shipper_id,
       COALESCE(l.present, FALSE) AS has_left, l.start_station_id AS left_station_id, l.start_station_name AS left_station_name,
       COALESCE(r.present, FALSE) AS has_right, r.start_station_id AS right_station_id, r.start_station_name AS right_station_name
FROM l FULL JOIN r
  ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id
