-- Per shipper, the most trips under way at once, with the first period that has so many.
WITH k AS (SELECT shipper_id, start_time AS b, end_time AS e FROM shipping_trips
           QUALIFY row_number() OVER (PARTITION BY trip_id, shipper_id
             ORDER BY loaded_at DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST) = 1),
     v AS (SELECT * FROM k WHERE e > b),
     d AS (SELECT shipper_id, moment, sum(d) AS d FROM (SELECT shipper_id, b AS moment, 1 AS d FROM v UNION ALL SELECT shipper_id, e, -1 FROM v)
           GROUP BY ALL HAVING sum(d) <> 0),
     r AS (SELECT shipper_id, moment, sum(d) OVER w AS n, lead(moment) OVER w AS until FROM d WINDOW w AS (PARTITION BY shipper_id ORDER BY moment)),
     p AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY shipper_id ORDER BY n DESC, moment) = 1),
     c AS (SELECT shipper_id, count(*) AS n_trips FROM v GROUP BY ALL)
SELECT c.shipper_id, n_trips, CAST(n AS BIGINT) AS peak_trips, moment AS peak_from, until AS peak_to
FROM c JOIN p ON c.shipper_id IS NOT DISTINCT FROM p.shipper_id
