-- Every departure with the manifest line reported last up to its start.
WITH departures AS (SELECT DISTINCT trip_id, shipper_id, start_time FROM shipping_trips),
found AS (
    SELECT d.trip_id, d.shipper_id, d.start_time,
           max({'at': m.reported_at, 'id': m.manifest_id, 'line': m.line_no, 'kg': m.declared_kg})
               FILTER (WHERE m.reported_at IS NOT NULL) AS l
    FROM departures d
    LEFT JOIN (SELECT DISTINCT trip_id, shipper_id, reported_at, manifest_id, line_no, declared_kg FROM trip_manifests) m
        ON m.trip_id IS NOT DISTINCT FROM d.trip_id AND m.shipper_id IS NOT DISTINCT FROM d.shipper_id
        AND m.reported_at <= d.start_time
    GROUP BY ALL)
SELECT trip_id, shipper_id, start_time, l.id AS manifest_id, l.line AS line_no, l.at AS reported_at, l.kg AS declared_kg
FROM found
