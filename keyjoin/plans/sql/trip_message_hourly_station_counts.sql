-- Events and distinct trips per start station and event hour.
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
SELECT start_station_id, date_trunc('hour', event_time) AS window_start, count(*) AS n_events, count(DISTINCT {'t': trip_id, 's': shipper_id}) AS n_trips FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
