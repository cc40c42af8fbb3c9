-- The twenty trip keys with the most rows.
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, trip_id ASC NULLS FIRST, shipper_id ASC NULLS FIRST) AS INTEGER) AS rank,
       trip_id, shipper_id, n_rows
FROM (SELECT trip_id, shipper_id, count(*) AS n_rows FROM shipping_trips GROUP BY ALL)
QUALIFY rank <= 20
