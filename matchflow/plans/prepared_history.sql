-- Prepared matches: typed rows with a date, both teams and both scores, plus
-- total goals, goal difference, result and calendar year.
SELECT season, date, home_team, away_team, home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       home_goals - away_goals AS goal_difference,
       CASE WHEN home_goals > away_goals THEN 'home_win'
            WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result,
       CAST(year(date) AS INTEGER) AS match_year
FROM ({{typed_history}}) typed
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
