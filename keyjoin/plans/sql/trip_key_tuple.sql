-- Every trip row with its struct key.
SELECT {'trip_id': trip_id, 'shipper_id': shipper_id} AS join_key, trip_id, shipper_id, loaded_at
FROM shipping_trips
