-- Pair counts per key on both sides, and pairs agreeing on a non-null start station.
WITH l AS (SELECT trip_id, shipper_id, count(*) AS n_left FROM shipping_trips GROUP BY ALL),
     r AS (SELECT trip_id, shipper_id, count(*) AS n_right FROM trip_manifests GROUP BY ALL),
     ls AS (SELECT trip_id, shipper_id, start_station_id, count(*) AS c FROM shipping_trips
            WHERE start_station_id IS NOT NULL GROUP BY ALL),
     rs AS (SELECT trip_id, shipper_id, start_station_id, count(*) AS c FROM trip_manifests
            WHERE start_station_id IS NOT NULL GROUP BY ALL),
     s AS (SELECT ls.trip_id, ls.shipper_id, sum(ls.c * rs.c) AS n_same FROM ls JOIN rs
           ON ls.trip_id IS NOT DISTINCT FROM rs.trip_id AND ls.shipper_id IS NOT DISTINCT FROM rs.shipper_id
           AND ls.start_station_id = rs.start_station_id GROUP BY ALL)
SELECT l.trip_id, l.shipper_id, n_left, n_right, n_left * n_right AS n_pairs,
       CAST(COALESCE(s.n_same, 0) AS BIGINT) AS n_same_station
FROM l JOIN r ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id
LEFT JOIN s ON l.trip_id IS NOT DISTINCT FROM s.trip_id AND l.shipper_id IS NOT DISTINCT FROM s.shipper_id
