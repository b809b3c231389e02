-- Goals per team from both sides of each match per 10-minute window, closed windows only.
SELECT time_bucket(INTERVAL '10 minutes', event_time) AS start,
       time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' AS "end",
       team, CAST(sum(goals) AS BIGINT) AS total_goals
FROM (SELECT event_time, home_team AS team, home_goals AS goals FROM ({{decoded_messages}}) h
      UNION ALL
      SELECT event_time, away_team AS team, away_goals AS goals FROM ({{decoded_messages}}) a) sides
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes'
       <= (SELECT max(event_time) - INTERVAL '10 minutes' FROM ({{decoded_messages}}) d)
