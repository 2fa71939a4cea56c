-- needs: modelling_set
WITH long AS (
  UNPIVOT (
    SELECT CAST(age AS DOUBLE) AS age, CAST(team_id AS DOUBLE) AS team_id, CAST(strength AS DOUBLE) AS strength,
           CAST(price_sum AS DOUBLE) AS price_sum, CAST(buy_clicks_count AS DOUBLE) AS buy_clicks_count,
           CAST(hit_count AS DOUBLE) AS hit_count, CAST(game_clicks_count AS DOUBLE) AS game_clicks_count,
           CAST(ad_clicks_count AS DOUBLE) AS ad_clicks_count, CAST(hit_rate AS DOUBLE) AS hit_rate,
           CAST(total_clicks AS DOUBLE) AS total_clicks, CAST(enc_platform_type AS DOUBLE) AS enc_platform_type,
           CAST(enc_country AS DOUBLE) AS enc_country, CAST(ranking_class AS DOUBLE) AS ranking_class
    FROM modelling_set
  ) ON age, team_id, strength, price_sum, buy_clicks_count, hit_count, game_clicks_count, ad_clicks_count,
       hit_rate, total_clicks, enc_platform_type, enc_country, ranking_class
  INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
