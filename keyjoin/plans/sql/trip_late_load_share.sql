-- Per shipper and starting week: trip rows, and those loaded more than 7 days after the trip started.
SELECT shipper_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > start_time + INTERVAL 168 HOUR) AS n_late,
       (count(*) FILTER (WHERE loaded_at > start_time + INTERVAL 168 HOUR))::DOUBLE / count(*) AS late_share
FROM shipping_trips GROUP BY ALL
