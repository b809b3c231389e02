-- Every raw match row with its date and scores read: scores as decimal numbers
-- truncated toward zero, dates from yyyy-MM-dd (optionally with a time) or
-- dd.MM.yyyy; surrounding white space ignored; anything unreadable is NULL.
SELECT source_file, season,
       CASE
         WHEN regexp_full_match(d, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,6})?))?)?')
              AND (length(d) = 10 OR (CAST(substr(d, 12, 2) AS INTEGER) < 24 AND CAST(substr(d, 15, 2) AS INTEGER) < 60))
           THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
           THEN CAST(try_strptime(d, '%d.%m.%Y') AS DATE)
       END AS date,
       home_team, away_team,
       CASE WHEN regexp_full_match(hg, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(hg, '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(hg, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER)
       END AS home_goals,
       CASE WHEN regexp_full_match(ag, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_extract(ag, '^([+-]?)', 1)
                          || coalesce(nullif(regexp_extract(ag, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER)
       END AS away_goals
FROM (SELECT *,
             regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
             regexp_replace(home_goals, '^\s+|\s+$', '', 'g') AS hg,
             regexp_replace(away_goals, '^\s+|\s+$', '', 'g') AS ag
      FROM match_history) raw
