-- Station ids seen under more than one name, with the reference name.
WITH t AS (SELECT start_station_id, start_station_name FROM shipping_trips
           WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL),
     g AS (SELECT start_station_id, count(DISTINCT start_station_name) AS n_names,
                  list(DISTINCT start_station_name ORDER BY start_station_name) AS names, count(*) AS n_rows
           FROM t GROUP BY 1 HAVING count(DISTINCT start_station_name) >= 2)
SELECT g.start_station_id, n_names, names, n_rows, s.station_name AS reference_name
FROM g LEFT JOIN stations s ON s.station_id = g.start_station_id
