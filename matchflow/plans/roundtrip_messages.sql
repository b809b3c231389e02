-- Decoded fields of the published history messages: texts unchanged, scores coerced.
SELECT date, season, home_team, away_team, home_goals, away_goals FROM ({{coerced_messages}}) c
