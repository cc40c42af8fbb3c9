-- Delivery counts per message id.
SELECT message_id, max(publish_time) AS publish_time, max(data) AS data, count(*) AS n_deliveries, max(delivery_attempt) AS max_attempt FROM trip_messages GROUP BY message_id
