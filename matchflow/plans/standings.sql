-- Standings per season (from 1 August) and team; repeated deliveries count once.
WITH matches AS (
  SELECT DISTINCT date, home_team, away_team, home_goals, away_goals
  FROM ({{prepared_history}}) prepared),
sides AS (
  SELECT date, home_team AS team, home_goals AS own, away_goals AS other FROM matches
  UNION ALL
  SELECT date, away_team, away_goals, home_goals FROM matches)
SELECT CAST(year(date) - CASE WHEN month(date) < 8 THEN 1 ELSE 0 END AS INTEGER) AS season_start, team,
       count(*) AS played, count(*) FILTER (own > other) AS won, count(*) FILTER (own = other) AS drawn,
       count(*) FILTER (own < other) AS lost, CAST(sum(own) AS BIGINT) AS goals_for,
       CAST(sum(other) AS BIGINT) AS goals_against,
       3 * count(*) FILTER (own > other) + count(*) FILTER (own = other) AS points
FROM sides GROUP BY 1, 2
