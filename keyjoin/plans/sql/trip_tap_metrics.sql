-- Trip rows projected to the four output columns.
SELECT trip_id, shipper_id, start_station_id, start_station_name FROM shipping_trips
