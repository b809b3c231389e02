-- Windows appended by run 1 (messages published before 2026-01-01 UTC) and run 2
-- (the rest, resumed from run 1's checkpoint; rows whose window closed under run 1's
-- watermark are dropped as late).
WITH d AS (
  SELECT d.*, m."timestamp" AS published
  FROM ({{decoded_messages}}) d
  JOIN match_messages m ON m.partition = d.partition AND m."offset" = d."offset"
  WHERE d.event_time IS NOT NULL
),
w1 AS (SELECT max(event_time) - INTERVAL '10 minutes' AS w
       FROM d WHERE published < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
w2 AS (SELECT greatest((SELECT w FROM w1),
                       max(event_time) - INTERVAL '10 minutes') AS w
       FROM d WHERE published >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
kept AS (
  SELECT * FROM d WHERE published < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL
  SELECT * FROM d WHERE published >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' > (SELECT w FROM w1)
)
SELECT time_bucket(INTERVAL '10 minutes', event_time) AS start,
       time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' AS "end",
       home_team AS team, CAST(sum(home_goals) AS BIGINT) AS total_goals
FROM kept
GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' <= (SELECT w FROM w2)
