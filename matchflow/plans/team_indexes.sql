-- Team-name indexes per side over the training rows (dated before 2025-08-01):
-- from 0 by descending frequency, ties by ascending name.
SELECT side, team, matches,
       CAST(row_number() OVER (PARTITION BY side ORDER BY matches DESC, team ASC) - 1 AS DOUBLE) AS team_index
FROM (SELECT 'home' AS side, home_team AS team, CAST(count(*) AS BIGINT) AS matches
      FROM ({{prepared_history}}) p WHERE date < DATE '2025-08-01' GROUP BY home_team
      UNION ALL
      SELECT 'away' AS side, away_team AS team, CAST(count(*) AS BIGINT) AS matches
      FROM ({{prepared_history}}) p WHERE date < DATE '2025-08-01' GROUP BY away_team) counts
