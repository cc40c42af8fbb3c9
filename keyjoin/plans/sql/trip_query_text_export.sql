-- Bracketed line of every trip row.
SELECT '[' || COALESCE(trip_id, 'null') || ', ' || COALESCE(shipper_id, 'null') || ', ' || COALESCE(start_station_id, 'null') || ', ' || COALESCE(start_station_name, 'null') || ']' AS line FROM shipping_trips
