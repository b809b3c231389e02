-- Raw rows that preparation drops, unchanged: a date, team or score is NULL or unreadable.
SELECT source_file, season, date, home_team, away_team, home_goals, away_goals
FROM match_history
WHERE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,6})?))?)?')
              AND (length(regexp_replace(date, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24 AND CAST(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60))
           THEN CAST(try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
           THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d.%m.%Y') AS DATE) END) IS NULL
   OR home_team IS NULL OR away_team IS NULL
   OR (CASE WHEN regexp_full_match(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(regexp_replace(home_goals, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL
   OR (CASE WHEN regexp_full_match(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(regexp_replace(away_goals, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL
