-- Complaints per week and normalised channel, with the channel's share of the week.
WITH c AS (SELECT date_trunc('week', created_date) AS week_start, lower(trim(channel)) AS channel, count(*) AS n_complaints
           FROM complaints GROUP BY ALL)
SELECT week_start, channel, n_complaints, n_complaints::DOUBLE / sum(n_complaints) OVER (PARTITION BY week_start) AS share
FROM c
