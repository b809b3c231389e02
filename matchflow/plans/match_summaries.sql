-- One line of text per prepared match.
SELECT date, home_team, away_team, home_goals, away_goals,
       strftime(date, '%Y-%m-%d') || ' ' || home_team || ' ' || CAST(home_goals AS VARCHAR) || '-'
         || CAST(away_goals AS VARCHAR) || ' ' || away_team AS summary
FROM ({{prepared_history}}) prepared
