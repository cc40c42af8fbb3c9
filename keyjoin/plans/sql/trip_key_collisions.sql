-- Text keys that stand for more than one distinct key pair.
WITH p AS (SELECT DISTINCT trip_id, shipper_id FROM (
             SELECT trip_id, shipper_id FROM shipping_trips UNION ALL SELECT trip_id, shipper_id FROM trip_manifests))
SELECT COALESCE(trip_id, 'null') || '#' || COALESCE(shipper_id, 'null') AS join_key, count(*) AS n_pairs,
       list({'trip_id': trip_id, 'shipper_id': shipper_id} ORDER BY trip_id ASC NULLS FIRST, shipper_id ASC NULLS FIRST) AS pairs
FROM p GROUP BY 1 HAVING count(*) >= 2
