-- Home goals per home team per 10-minute window, only windows closed by the final
-- watermark (latest event time minus 10 minutes).
SELECT * FROM ({{home_goal_windows}}) w
WHERE w."end" <= (SELECT max(event_time) - INTERVAL '10 minutes' FROM ({{decoded_messages}}) d)
