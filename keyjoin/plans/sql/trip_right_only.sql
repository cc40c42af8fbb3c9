-- One manifest survivor per key without a trip.
SELECT trip_id, shipper_id, start_station_id, start_station_name
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY reported_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn FROM trip_manifests) m
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM shipping_trips t
  WHERE m.trip_id IS NOT DISTINCT FROM t.trip_id AND m.shipper_id IS NOT DISTINCT FROM t.shipper_id)
