-- Matches and share per result in the training split (before 2025-08-01) and the holdout.
SELECT split, result, matches,
       CAST(matches AS DOUBLE) / sum(matches) OVER (PARTITION BY split) AS share
FROM (SELECT CASE WHEN date < DATE '2025-08-01' THEN 'train' ELSE 'holdout' END AS split,
             result, CAST(count(*) AS BIGINT) AS matches
      FROM ({{prepared_history}}) prepared
      GROUP BY 1, 2) counts
