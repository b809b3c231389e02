-- Training rows with their label and both team indexes.
SELECT p.home_team, p.away_team,
       CASE p.result WHEN 'home_win' THEN 0.0 WHEN 'draw' THEN 1.0 WHEN 'away_win' THEN 2.0 ELSE 1.0 END AS label,
       h.team_index AS home_team_index, a.team_index AS away_team_index
FROM ({{prepared_history}}) p
JOIN (SELECT team, team_index FROM ({{team_indexes}}) t WHERE side = 'home') h ON h.team = p.home_team
JOIN (SELECT team, team_index FROM ({{team_indexes}}) t WHERE side = 'away') a ON a.team = p.away_team
WHERE p.date < DATE '2025-08-01'
