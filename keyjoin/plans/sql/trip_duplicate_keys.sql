-- Keys loaded more than once, with distinct versions and load span.
SELECT trip_id, shipper_id, count(*) AS n_rows, count(DISTINCT s) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, {'a': trip_id, 'b': shipper_id, 'c': start_station_id, 'd': start_station_name,
                 'e': end_station_id, 'f': end_station_name, 'g': start_time, 'h': end_time,
                 'i': distance_km, 'j': cargo_kg, 'k': trip_status, 'l': loaded_at, 'm': notes} AS s
      FROM shipping_trips)
GROUP BY trip_id, shipper_id HAVING count(*) >= 2
