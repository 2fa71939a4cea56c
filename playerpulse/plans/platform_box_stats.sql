-- needs: user_profile
WITH wide AS (
  SELECT platform_type, CAST(buy_clicks_count AS DOUBLE) AS buy_clicks_count,
         CAST(game_clicks_count AS DOUBLE) AS game_clicks_count, CAST(ad_clicks_count AS DOUBLE) AS ad_clicks_count,
         CAST(hit_count AS DOUBLE) AS hit_count
  FROM user_profile WHERE platform_type IS NOT NULL
),
long AS (
  SELECT platform_type, 'buy_clicks_count' AS metric, buy_clicks_count AS value FROM wide
  UNION ALL SELECT platform_type, 'game_clicks_count', game_clicks_count FROM wide
  UNION ALL SELECT platform_type, 'ad_clicks_count', ad_clicks_count FROM wide
  UNION ALL SELECT platform_type, 'hit_count', hit_count FROM wide
),
q AS (
  SELECT platform_type, metric, count(value) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY platform_type, metric
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.platform_type, f.metric, f.n, f.q1, f.median, f.q3,
       least(min(l.value) FILTER (WHERE l.value >= f.lo), f.q1) AS lower_whisker,
       greatest(max(l.value) FILTER (WHERE l.value <= f.hi), f.q3) AS upper_whisker
FROM f JOIN long l ON l.platform_type = f.platform_type AND l.metric = f.metric
GROUP BY f.platform_type, f.metric, f.n, f.q1, f.median, f.q3, f.lo, f.hi
