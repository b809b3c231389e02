-- Messages dropped as late by the append-mode 10-minute job when every message is
-- its own micro-batch: in arrival order (broker time, partition, offset), a message
-- is late when the latest event time among earlier messages, minus 10 minutes, is at
-- or after its window's end.  closed_by is the first earlier message whose event time
-- reached that window's end plus 10 minutes.
WITH d AS (
  SELECT d.partition, d."offset", m."timestamp", d.event_time, d.home_team, d.home_goals,
         time_bucket(INTERVAL '10 minutes', d.event_time) AS window_start,
         time_bucket(INTERVAL '10 minutes', d.event_time) + INTERVAL '10 minutes' AS window_end
  FROM ({{decoded_messages}}) d
  JOIN match_messages m ON m.partition = d.partition AND m."offset" = d."offset"
  WHERE d.event_time IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS arrival,
         max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM d
),
late AS (
  SELECT * FROM ordered WHERE latest_before - INTERVAL '10 minutes' >= window_end
)
SELECT l.partition, l."offset", l."timestamp", l.event_time, l.home_team, l.home_goals,
       l.window_start, l.window_end,
       c."timestamp" AS closed_at, c.partition AS closed_by_partition, c."offset" AS closed_by_offset
FROM late l
JOIN ordered c ON c.arrival = (
  SELECT min(o.arrival) FROM ordered o WHERE o.event_time - INTERVAL '10 minutes' >= l.window_end)
