-- Messages without a readable event time, with their payload as text.
SELECT m.partition, m."offset", m."timestamp", decode(m.value) AS value
FROM match_messages m
JOIN ({{decoded_messages}}) d ON d.partition = m.partition AND d."offset" = m."offset"
WHERE d.event_time IS NULL
