-- Trip survivor cargo weight against the weight declared on the key's distinct manifest lines.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, shipper_id ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST, cargo_kg DESC NULLS LAST) AS rn FROM shipping_trips) WHERE rn = 1),
     m AS (SELECT trip_id, shipper_id, count(*) AS n_lines, sum(declared_kg) AS declared_kg
           FROM (SELECT DISTINCT trip_id, shipper_id, manifest_id, line_no, declared_kg FROM trip_manifests)
           GROUP BY trip_id, shipper_id)
SELECT l.trip_id, l.shipper_id, l.cargo_kg, m.declared_kg, m.n_lines, m.declared_kg - l.cargo_kg AS diff_kg
FROM l JOIN m ON l.trip_id IS NOT DISTINCT FROM m.trip_id AND l.shipper_id IS NOT DISTINCT FROM m.shipper_id
