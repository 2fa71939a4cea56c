-- needs: modelling_set, naive_bayes_model
WITH numbered AS (
  SELECT row_number() OVER () AS rid, user_id, ranking_class,
         CAST(age AS DOUBLE) AS age, CAST(team_id AS DOUBLE) AS team_id,
         CAST(strength AS DOUBLE) AS strength, CAST(price_sum AS DOUBLE) AS price_sum,
         CAST(buy_clicks_count AS DOUBLE) AS buy_clicks_count, CAST(hit_count AS DOUBLE) AS hit_count,
         CAST(game_clicks_count AS DOUBLE) AS game_clicks_count, CAST(ad_clicks_count AS DOUBLE) AS ad_clicks_count,
         CAST(hit_rate AS DOUBLE) AS hit_rate, CAST(total_clicks AS DOUBLE) AS total_clicks,
         CAST(enc_platform_type AS DOUBLE) AS enc_platform_type, CAST(enc_country AS DOUBLE) AS enc_country
  FROM modelling_set
),
long AS (
  UNPIVOT numbered ON age, team_id, strength, price_sum, buy_clicks_count, hit_count, game_clicks_count,
                      ad_clicks_count, hit_rate, total_clicks, enc_platform_type, enc_country
  INTO NAME feature VALUE x
),
scores AS (
  SELECT l.rid, l.user_id, l.ranking_class, m.label,
         ln(any_value(m.prior)) + sum(-0.5 * ln(2 * pi() * m.variance) - (l.x - m.mean) * (l.x - m.mean) / (2 * m.variance)) AS lp
  FROM long l JOIN naive_bayes_model m ON m.feature = l.feature
  GROUP BY l.rid, l.user_id, l.ranking_class, m.label
)
SELECT user_id, ranking_class, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY lp DESC, label ASC) AS rn FROM scores
) WHERE rn = 1
