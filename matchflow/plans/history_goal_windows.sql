-- Home goals per home team per 10-minute window over the published history
-- (every window): event time from the raw date text, scores coerced to 0.
SELECT time_bucket(INTERVAL '10 minutes', event_time) AS start,
       time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' AS "end",
       home_team AS team, CAST(sum(home_goals) AS BIGINT) AS total_goals
FROM (
  SELECT home_team, home_goals,
         CASE
           WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?')
             THEN try_strptime(substr(d, 1, 10) || ' ' || rpad(substr(d, 12, 8), 8, ':00'), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
           WHEN regexp_full_match(d, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN try_strptime(d, '%d.%m.%Y')
         END AS event_time
  FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS d FROM ({{coerced_messages}}) c) c1
) timed
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
