-- Prepared matches, keeping source_file, after exchanging the away_team and
-- away_goals values of files under sample/ (written in the swapped layout).
SELECT source_file, season, date, home_team, away_team, home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       home_goals - away_goals AS goal_difference,
       CASE WHEN home_goals > away_goals THEN 'home_win'
            WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result,
       CAST(year(date) AS INTEGER) AS match_year
FROM (SELECT source_file, season,
       CASE
         WHEN regexp_full_match(d, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,6})?))?)?')
              AND (length(d) = 10 OR (CAST(substr(d, 12, 2) AS INTEGER) < 24 AND CAST(substr(d, 15, 2) AS INTEGER) < 60))
           THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
           THEN CAST(try_strptime(d, '%d.%m.%Y') AS DATE)
       END AS date,
       home_team, away_team,
       CASE WHEN regexp_full_match(hg, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(hg, '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(hg, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER)
       END AS home_goals,
       CASE WHEN regexp_full_match(ag, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(ag, '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(ag, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER)
       END AS away_goals
FROM (SELECT *,
             regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
             regexp_replace(home_goals, '^\s+|\s+$', '', 'g') AS hg,
             regexp_replace(away_goals, '^\s+|\s+$', '', 'g') AS ag
      FROM (SELECT source_file, season, date, home_team,
                   CASE WHEN starts_with(source_file, 'sample/') THEN away_goals ELSE away_team END AS away_team,
                   home_goals,
                   CASE WHEN starts_with(source_file, 'sample/') THEN away_team ELSE away_goals END AS away_goals
            FROM match_history) swapped) raw) typed
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
