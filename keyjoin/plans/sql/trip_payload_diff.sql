-- Station fields where the trip and manifest survivors of a matched key differ.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM shipping_trips) WHERE rn = 1),
     r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY reported_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM trip_manifests) WHERE rn = 1),
     j AS (SELECT l.trip_id, l.shipper_id, l.start_station_id AS li, r.start_station_id AS ri,
                  l.start_station_name AS ln, r.start_station_name AS rn2
           FROM l JOIN r ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id)
SELECT trip_id, shipper_id, 'start_station_id' AS field, li AS left_value, ri AS right_value FROM j WHERE li IS DISTINCT FROM ri
UNION ALL
SELECT trip_id, shipper_id, 'start_station_name', ln, rn2 FROM j WHERE ln IS DISTINCT FROM rn2
