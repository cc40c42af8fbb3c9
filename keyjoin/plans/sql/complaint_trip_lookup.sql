-- Complaints naming a trip: whether it exists and its survivor's start station.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM shipping_trips) WHERE rn = 1)
SELECT c.unique_key, c.trip_id, c.shipper_id, l.trip_id IS NOT NULL AS trip_found, l.start_station_id
FROM complaints c LEFT JOIN l ON c.trip_id = l.trip_id AND c.shipper_id IS NOT DISTINCT FROM l.shipper_id
WHERE c.trip_id IS NOT NULL
