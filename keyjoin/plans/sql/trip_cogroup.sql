-- All station values of each side per trip key, sorted, null first.
WITH u AS (SELECT trip_id, shipper_id, 0 AS side, start_station_id, start_station_name FROM shipping_trips
           UNION ALL
           SELECT trip_id, shipper_id, 1, start_station_id, start_station_name FROM trip_manifests)
SELECT trip_id, shipper_id,
  COALESCE(list({'start_station_id': start_station_id, 'start_station_name': start_station_name}
       ORDER BY start_station_id ASC NULLS FIRST, start_station_name ASC NULLS FIRST) FILTER (WHERE side = 0), []) AS left_rows,
  COALESCE(list({'start_station_id': start_station_id, 'start_station_name': start_station_name}
       ORDER BY start_station_id ASC NULLS FIRST, start_station_name ASC NULLS FIRST) FILTER (WHERE side = 1), []) AS right_rows
FROM u GROUP BY trip_id, shipper_id
