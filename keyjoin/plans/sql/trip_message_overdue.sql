-- Starts without an end of their trip key within 24 hours, as of the latest event.
WITH p AS (SELECT message_id, publish_time, delivery_attempt, data,
                  CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN 1 ELSE 0 END AS ok FROM trip_messages),
     ev AS (SELECT DISTINCT message_id, publish_time,
                  data->>'trip_id' AS trip_id,
                  CASE WHEN json_exists(data, '$.shipper_id') THEN data->>'shipper_id' ELSE data->>'shipperId' END AS shipper_id,
                  data->>'start_station_id' AS start_station_id, data->>'start_station_name' AS start_station_name,
                  data->>'event_type' AS event_type,
                  TRY_CAST(data->>'event_time' AS TIMESTAMPTZ) AS event_time,
                  CASE WHEN json_type(data, '$.cargo_kg') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(data->>'cargo_kg' AS DOUBLE) END AS cargo_kg
           FROM p WHERE ok = 1)
SELECT message_id, trip_id, shipper_id, start_station_id, event_time AS started_at FROM ev s
WHERE event_type = 'trip_started' AND event_time <= (SELECT max(event_time) FROM ev) - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM ev e WHERE e.event_type = 'trip_ended'
                  AND e.trip_id IS NOT DISTINCT FROM s.trip_id AND e.shipper_id IS NOT DISTINCT FROM s.shipper_id
                  AND e.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 24 HOUR)
