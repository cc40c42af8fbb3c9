-- Closed complaints per type and channel, and those reopened after their first closing.
WITH s AS (SELECT unique_key,
                  min(status_change_date) FILTER (WHERE lower(trim(status, ' ')) = 'closed') AS first_closed,
                  max(status_change_date) FILTER (WHERE lower(trim(status, ' ')) = 'reopened') AS last_reopened
           FROM complaint_status WHERE status_change_date IS NOT NULL GROUP BY unique_key),
     c AS (SELECT unique_key,
                  CASE WHEN complaint_type IS NULL THEN NULL ELSE
                    array_to_string(list_transform(string_split(lower(regexp_replace(trim(complaint_type), '\s+', ' ', 'g')), ' '),
                                    lambda w: upper(w[1]) || w[2:]), ' ') END AS complaint_type,
                  lower(trim(channel)) AS channel
           FROM complaints)
SELECT complaint_type, channel, count(*) AS n_closed,
       count(*) FILTER (WHERE last_reopened > first_closed) AS n_reopened,
       (count(*) FILTER (WHERE last_reopened > first_closed))::DOUBLE / count(*) AS reopen_rate
FROM c JOIN s USING (unique_key) WHERE first_closed IS NOT NULL GROUP BY ALL
