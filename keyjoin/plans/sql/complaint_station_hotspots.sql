-- Complaints per station and Monday-based week, with station details and trip presence.
WITH c AS (SELECT station_id, date_trunc('week', created_date) AS week_start, count(*) AS n_complaints
           FROM complaints WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT c.station_id, c.week_start, c.n_complaints, s.station_name, s.city,
       s.station_id IS NOT NULL AS known_station,
       EXISTS (SELECT 1 FROM shipping_trips t WHERE t.start_station_id = c.station_id) AS has_trips
FROM c LEFT JOIN stations s ON s.station_id = c.station_id
