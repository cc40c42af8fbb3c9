-- Matching on the unescaped text key, one trip row per text key on both sides.
WITH t AS (SELECT COALESCE(trip_id, 'null') || '#' || COALESCE(shipper_id, 'null') AS join_key, * FROM shipping_trips),
     m AS (SELECT DISTINCT COALESCE(trip_id, 'null') || '#' || COALESCE(shipper_id, 'null') AS join_key FROM trip_manifests)
SELECT join_key, trip_id, shipper_id, start_station_id, start_station_name FROM (
  SELECT *, row_number() OVER (PARTITION BY join_key ORDER BY loaded_at DESC, trip_id DESC NULLS LAST,
      shipper_id DESC NULLS LAST, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST) AS rn
  FROM t WHERE join_key IN (SELECT join_key FROM m)) WHERE rn = 1
