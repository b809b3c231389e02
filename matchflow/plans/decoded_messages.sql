-- Every stored topic message decoded with the fixed six-field schema, plus its
-- event time (UTC): yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, or a bare
-- yyyy-MM-dd / dd.MM.yyyy day at midnight.
SELECT partition, "offset", date, season, home_team, away_team, home_goals, away_goals,
       CASE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(substr(d, 1, 10) || ' ' || substr(d, 12), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
         WHEN regexp_full_match(d, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN try_strptime(d, '%d.%m.%Y')
       END AS event_time
FROM (
  SELECT partition, "offset", date, season, home_team, away_team, home_goals, away_goals,
         date AS d
  FROM (
    SELECT partition, "offset",
           CASE WHEN obj AND json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') END AS date,
           CASE WHEN obj AND json_type(j, '$.season') = 'VARCHAR' THEN json_extract_string(j, '$.season') END AS season,
           CASE WHEN obj AND json_type(j, '$.home_team') = 'VARCHAR' THEN json_extract_string(j, '$.home_team') END AS home_team,
           CASE WHEN obj AND json_type(j, '$.away_team') = 'VARCHAR' THEN json_extract_string(j, '$.away_team') END AS away_team,
           CASE WHEN obj AND json_type(j, '$.home_goals') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.home_goals') AS INTEGER) END AS home_goals,
           CASE WHEN obj AND json_type(j, '$.away_goals') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.away_goals') AS INTEGER) END AS away_goals
    FROM (
      SELECT partition, "offset", t,
             CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj,
             CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS j
      FROM (SELECT partition, "offset", decode(value) AS t FROM match_messages) raw
    ) parsed
  ) fields
) decoded
