-- needs: user_profile
WITH numbered AS (
  SELECT row_number() OVER () AS rid,
         CAST(user_id AS DOUBLE) AS user_id, CAST(age AS DOUBLE) AS age, CAST(team_id AS DOUBLE) AS team_id,
         CAST(strength AS DOUBLE) AS strength, CAST(price_sum AS DOUBLE) AS price_sum,
         CAST(buy_clicks_count AS DOUBLE) AS buy_clicks_count, CAST(hit_count AS DOUBLE) AS hit_count,
         CAST(game_clicks_count AS DOUBLE) AS game_clicks_count, CAST(ad_clicks_count AS DOUBLE) AS ad_clicks_count,
         CAST(hit_rate AS DOUBLE) AS hit_rate, CAST(ranking_class AS DOUBLE) AS ranking_class,
         CAST(total_clicks AS DOUBLE) AS total_clicks
  FROM user_profile
),
long AS (
  UNPIVOT numbered ON user_id, age, team_id, strength, price_sum, buy_clicks_count, hit_count, game_clicks_count,
                      ad_clicks_count, hit_rate, ranking_class, total_clicks
  INTO NAME name VALUE value
),
names AS (SELECT DISTINCT name FROM long),
pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.rid = b.rid
),
m AS (
  SELECT column_a, column_b, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM pairs GROUP BY column_a, column_b
)
SELECT a.name AS column_a, b.name AS column_b,
       CASE WHEN m.sxx > 0 AND m.syy > 0 THEN
         CASE WHEN a.name = b.name THEN 1.0 ELSE greatest(-1.0, least(1.0, m.sxy / sqrt(m.sxx * m.syy))) END
       END AS corr
FROM names a CROSS JOIN names b
LEFT JOIN m ON m.column_a = a.name AND m.column_b = b.name
