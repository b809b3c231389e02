-- Messages read, unreadable, undated and late per month of publication, where each
-- month meets the watermark that the months before it have left.
WITH d AS (
  SELECT CAST(date_trunc('month', m."timestamp" AT TIME ZONE 'UTC') AS DATE) AS month, d.event_time,
         CASE WHEN json_valid(decode(m.value)) THEN json_type(decode(m.value)) = 'OBJECT' ELSE false END AS readable
  FROM ({{decoded_messages}}) d
  JOIN match_messages m ON m.partition = d.partition AND m."offset" = d."offset"
),
marks AS (
  SELECT month, max(max(event_time)) OVER (
           ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '10 minutes' AS watermark
  FROM d GROUP BY month
)
SELECT month, count(*) AS messages, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND event_time IS NULL) AS undated,
       count(*) FILTER (time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' <= watermark) AS late,
       any_value(watermark) AS watermark
FROM d JOIN marks USING (month)
GROUP BY month
