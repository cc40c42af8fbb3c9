-- Keys matched ignoring case and surrounding blanks, with an exact-match flag.
WITH l AS (SELECT upper(trim(trip_id, E' \t\r\n')) AS nt, upper(trim(shipper_id, E' \t\r\n')) AS ns, trip_id, shipper_id FROM shipping_trips),
     r AS (SELECT upper(trim(trip_id, E' \t\r\n')) AS nt, upper(trim(shipper_id, E' \t\r\n')) AS ns, trip_id, shipper_id FROM trip_manifests),
     lc AS (SELECT nt, ns, count(*) AS n FROM l GROUP BY ALL),
     rc AS (SELECT nt, ns, count(*) AS n FROM r GROUP BY ALL),
     ex AS (SELECT DISTINCT l.nt, l.ns FROM (SELECT DISTINCT * FROM l) l JOIN (SELECT DISTINCT trip_id, shipper_id FROM r) r
            ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id)
SELECT lc.nt AS norm_trip_id, lc.ns AS norm_shipper_id, lc.n AS n_left_rows, rc.n AS n_right_rows,
       ex.nt IS NOT NULL OR ex.ns IS NOT NULL OR (lc.nt IS NULL AND lc.ns IS NULL AND EXISTS (
         SELECT 1 FROM ex e2 WHERE e2.nt IS NULL AND e2.ns IS NULL)) AS exact_match
FROM lc JOIN rc ON lc.nt IS NOT DISTINCT FROM rc.nt AND lc.ns IS NOT DISTINCT FROM rc.ns
LEFT JOIN ex ON lc.nt IS NOT DISTINCT FROM ex.nt AND lc.ns IS NOT DISTINCT FROM ex.ns
