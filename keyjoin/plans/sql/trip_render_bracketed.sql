-- Bracketed lines with nulls printed, and with nulls skipped.
SELECT '[' || COALESCE(trip_id, 'null') || ', ' || COALESCE(shipper_id, 'null') || ', '
           || COALESCE(start_station_id, 'null') || ', ' || COALESCE(start_station_name, 'null') || ']' AS line,
       '[' || concat_ws(', ', trip_id, shipper_id, start_station_id, start_station_name) || ']' AS line_skip
FROM shipping_trips
