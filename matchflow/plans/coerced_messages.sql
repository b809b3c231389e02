-- Raw history rows as published messages: texts as they stand, scores read as
-- decimal numbers truncated toward zero with anything unreadable as 0.
SELECT to_json(struct_pack(date := date, season := season, home_team := home_team,
                           away_team := away_team, home_goals := home_goals,
                           away_goals := away_goals)) AS value,
       date, season, home_team, away_team, home_goals, away_goals
FROM (
  SELECT date, season, home_team, away_team,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                       THEN TRY_CAST(regexp_extract(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1)
                                     || coalesce(nullif(regexp_extract(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END, 0) AS home_goals,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                       THEN TRY_CAST(regexp_extract(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1)
                                     || coalesce(nullif(regexp_extract(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END, 0) AS away_goals
  FROM match_history
) coerced
