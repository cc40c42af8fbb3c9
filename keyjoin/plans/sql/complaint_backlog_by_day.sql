-- Complaints created on, and open at the end of, every day, looked up complaint by complaint.
WITH s AS (SELECT s.* FROM complaint_status s SEMI JOIN complaints USING (unique_key) WHERE status_change_date IS NOT NULL),
     span AS (SELECT min(created_date)::DATE AS a,
                     greatest(max(created_date), (SELECT max(status_change_date) FROM s))::DATE AS b FROM complaints),
     days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM span),
     -- From each distinct change until the next one a complaint keeps that status.
     ranked AS (SELECT unique_key, status_change_date AS since, status,
                       lead(status_change_date) OVER (PARTITION BY unique_key
                                                      ORDER BY status_change_date, status NULLS FIRST) AS until
                FROM s),
     closed AS (SELECT d.day, count(*) AS n
                FROM days d
                JOIN ranked r ON r.since < d.day + INTERVAL 1 DAY AND (r.until IS NULL OR r.until >= d.day + INTERVAL 1 DAY)
                JOIN complaints c ON c.unique_key = r.unique_key AND c.created_date < d.day + INTERVAL 1 DAY
                WHERE lower(regexp_replace(r.status, '^\s+|\s+$', '', 'g')) = 'closed'
                GROUP BY d.day),
     created AS (SELECT created_date::DATE AS day, count(*) AS n FROM complaints GROUP BY ALL)
SELECT d.day, coalesce(n.n, 0) AS n_created,
       (sum(coalesce(n.n, 0)) OVER (ORDER BY d.day))::BIGINT - coalesce(x.n, 0) AS n_open
FROM days d LEFT JOIN created n USING (day) LEFT JOIN closed x USING (day)
