-- Home goals per home team per 10-minute window, every window (complete table).
SELECT time_bucket(INTERVAL '10 minutes', event_time) AS start,
       time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' AS "end",
       home_team AS team, CAST(sum(home_goals) AS BIGINT) AS total_goals
FROM ({{decoded_messages}}) d
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
