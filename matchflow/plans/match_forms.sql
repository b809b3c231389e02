-- Every match with both teams' form on earlier dates of its season (from 1 August).
WITH matches AS (
  SELECT DISTINCT date, home_team, away_team, home_goals, away_goals, result,
         year(date) - CASE WHEN month(date) < 8 THEN 1 ELSE 0 END AS season
  FROM ({{prepared_history}}) prepared),
sides AS (
  SELECT season, date, home_team AS team, home_goals AS own, away_goals AS other FROM matches
  UNION ALL
  SELECT season, date, away_team, away_goals, home_goals FROM matches),
forms AS (
  SELECT now.season, now.date, now.team, count(past.date) AS played,
         coalesce(sum(CASE WHEN past.own > past.other THEN 3 WHEN past.own = past.other THEN 1 ELSE 0 END), 0) AS points,
         coalesce(sum(past.own - past.other), 0) AS goal_difference
  FROM (SELECT DISTINCT season, date, team FROM sides) now
  LEFT JOIN sides past ON past.season = now.season AND past.team = now.team AND past.date < now.date
  GROUP BY ALL)
SELECT m.date, m.home_team, m.away_team, m.home_goals, m.away_goals, m.result,
       h.played AS home_played, CAST(h.points AS BIGINT) AS home_points,
       CAST(h.goal_difference AS BIGINT) AS home_goal_difference,
       a.played AS away_played, CAST(a.points AS BIGINT) AS away_points,
       CAST(a.goal_difference AS BIGINT) AS away_goal_difference
FROM matches m
JOIN forms h ON h.date = m.date AND h.team = m.home_team
JOIN forms a ON a.date = m.date AND a.team = m.away_team
