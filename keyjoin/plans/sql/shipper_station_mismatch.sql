-- Matched keys per shipper and those whose survivors disagree on the start station.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM shipping_trips) WHERE rn = 1),
     r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY reported_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM trip_manifests) WHERE rn = 1),
     j AS (SELECT l.shipper_id, l.start_station_id IS DISTINCT FROM r.start_station_id AS differs
           FROM l JOIN r ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id)
SELECT shipper_id, count(*) AS n_matched_keys, count(*) FILTER (WHERE differs) AS n_station_mismatch,
       (count(*) FILTER (WHERE differs))::DOUBLE / count(*) AS mismatch_rate
FROM j GROUP BY shipper_id
