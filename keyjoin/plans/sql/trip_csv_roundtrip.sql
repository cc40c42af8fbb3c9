-- The exported trip columns, unchanged.
SELECT trip_id, shipper_id, start_station_id, start_station_name, loaded_at, notes FROM shipping_trips
