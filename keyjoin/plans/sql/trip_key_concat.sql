-- Every trip row with the unescaped text key.
SELECT COALESCE(trip_id, 'null') || '#' || COALESCE(shipper_id, 'null') AS join_key, trip_id, shipper_id, loaded_at
FROM shipping_trips
