-- Matched, left-only and right-only key and row counts.
WITH l AS (SELECT trip_id, shipper_id, count(*) AS nl FROM shipping_trips GROUP BY ALL),
     r AS (SELECT trip_id, shipper_id, count(*) AS nr FROM trip_manifests GROUP BY ALL),
     j AS (SELECT CASE WHEN nl > 0 AND nr > 0 THEN 'matched' WHEN nl > 0 THEN 'left_only' ELSE 'right_only' END AS category,
                  COALESCE(nl, 0) AS nl, COALESCE(nr, 0) AS nr
           FROM l FULL JOIN r ON l.trip_id IS NOT DISTINCT FROM r.trip_id AND l.shipper_id IS NOT DISTINCT FROM r.shipper_id),
     c AS (SELECT * FROM (VALUES ('matched'), ('left_only'), ('right_only')) v(category))
SELECT c.category, count(j.category) AS n_keys, CAST(COALESCE(sum(j.nl), 0) AS BIGINT) AS n_left_rows,
       CAST(COALESCE(sum(j.nr), 0) AS BIGINT) AS n_right_rows
FROM c LEFT JOIN j ON c.category = j.category GROUP BY c.category
