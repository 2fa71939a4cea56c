-- needs: modelling_set
WITH long AS (
  UNPIVOT (
    SELECT ranking_class, CAST(age AS DOUBLE) AS age, CAST(team_id AS DOUBLE) AS team_id,
           CAST(strength AS DOUBLE) AS strength, CAST(price_sum AS DOUBLE) AS price_sum,
           CAST(buy_clicks_count AS DOUBLE) AS buy_clicks_count, CAST(hit_count AS DOUBLE) AS hit_count,
           CAST(game_clicks_count AS DOUBLE) AS game_clicks_count, CAST(ad_clicks_count AS DOUBLE) AS ad_clicks_count,
           CAST(hit_rate AS DOUBLE) AS hit_rate, CAST(total_clicks AS DOUBLE) AS total_clicks,
           CAST(enc_platform_type AS DOUBLE) AS enc_platform_type, CAST(enc_country AS DOUBLE) AS enc_country
    FROM modelling_set
  ) ON age, team_id, strength, price_sum, buy_clicks_count, hit_count, game_clicks_count, ad_clicks_count,
       hit_rate, total_clicks, enc_platform_type, enc_country
  INTO NAME feature VALUE x
),
per_class AS (SELECT ranking_class AS label, feature, avg(x) AS mean, var_pop(x) AS v FROM long GROUP BY ALL),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT feature, var_pop(x) AS v FROM long GROUP BY feature)),
priors AS (
  SELECT ranking_class AS label, count(*) / sum(count(*)) OVER () AS prior FROM modelling_set GROUP BY ranking_class
)
SELECT CAST(p.label AS INTEGER) AS label, p.feature, q.prior, p.mean, p.v + eps.e AS variance
FROM per_class p JOIN priors q ON q.label = p.label CROSS JOIN eps
