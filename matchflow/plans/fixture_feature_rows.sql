-- Team indexes of each requested fixture; a name unknown on its side (or NULL)
-- gets the number of names known on that side.
SELECT f.fixture_id, f.home_team, f.away_team,
       coalesce(h.team_index, (SELECT CAST(count(*) AS DOUBLE) FROM ({{team_indexes}}) t WHERE side = 'home')) AS home_team_index,
       coalesce(a.team_index, (SELECT CAST(count(*) AS DOUBLE) FROM ({{team_indexes}}) t WHERE side = 'away')) AS away_team_index
FROM fixture_requests f
LEFT JOIN (SELECT team, team_index FROM ({{team_indexes}}) t WHERE side = 'home') h ON h.team = f.home_team
LEFT JOIN (SELECT team, team_index FROM ({{team_indexes}}) t WHERE side = 'away') a ON a.team = f.away_team
