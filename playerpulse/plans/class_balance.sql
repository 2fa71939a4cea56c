-- needs: user_profile, modelling_set
WITH stages AS (
  SELECT 'profile' AS stage, ranking_class FROM user_profile
  UNION ALL SELECT 'modelling', ranking_class FROM modelling_set
),
c AS (
  SELECT s.stage, count(x.ranking_class) FILTER (WHERE x.ranking_class > 0) AS above, count(x.stage) AS total
  FROM (VALUES ('profile'), ('modelling')) s(stage) LEFT JOIN stages x ON x.stage = s.stage
  GROUP BY s.stage
)
SELECT stage, 'above' AS side, above AS rows, CASE WHEN total > 0 THEN 100.0 * above / total END AS share_pct FROM c
UNION ALL
SELECT stage, 'not_above', total - above, CASE WHEN total > 0 THEN 100.0 * (total - above) / total END FROM c
