-- Every spelling of a club's name and the one used most among those equal but for case and padding.
WITH matches AS (
  SELECT home_team, away_team FROM ({{prepared_history}}) prepared
  UNION ALL SELECT home_team, away_team FROM ({{decoded_messages}}) decoded
  UNION ALL SELECT home_team, away_team FROM fixture_requests),
uses AS (
  SELECT spelling, count(*) AS uses
  FROM (SELECT home_team AS spelling FROM matches UNION ALL SELECT away_team FROM matches) names
  WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT spelling,
       first_value(spelling) OVER (
         PARTITION BY lower(regexp_replace(spelling, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'))
         ORDER BY uses DESC, spelling) AS club,
       uses
FROM uses
