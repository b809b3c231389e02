-- Decoded messages as prepared match rows: calendar date from the message date,
-- rows missing a date, team or score dropped, derived columns added.
SELECT partition, "offset", season, date, home_team, away_team, home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       home_goals - away_goals AS goal_difference,
       CASE WHEN home_goals > away_goals THEN 'home_win'
            WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result,
       CAST(year(date) AS INTEGER) AS match_year
FROM (
  SELECT partition, "offset", season, home_team, away_team, home_goals, away_goals,
         CASE
           WHEN regexp_full_match(d, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,6})?))?)?')
                AND (length(d) = 10 OR (CAST(substr(d, 12, 2) AS INTEGER) < 24 AND CAST(substr(d, 15, 2) AS INTEGER) < 60))
             THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(d, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
             THEN CAST(try_strptime(d, '%d.%m.%Y') AS DATE)
         END AS date
  FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS d FROM ({{decoded_messages}}) m0) m1
) typed
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
