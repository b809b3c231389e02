-- Home goals per home team per UTC day, only days closed by the final watermark
-- (latest event time minus one day).
SELECT time_bucket(INTERVAL '1 day', event_time) AS start,
       time_bucket(INTERVAL '1 day', event_time) + INTERVAL '1 day' AS "end",
       home_team AS team, CAST(sum(home_goals) AS BIGINT) AS total_goals
FROM ({{decoded_messages}}) d
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL '1 day', event_time) + INTERVAL '1 day'
       <= (SELECT max(event_time) - INTERVAL '1 day' FROM ({{decoded_messages}}) d2)
