-- needs: user_profile
WITH filled AS (
  SELECT user_id, age, coalesce(team_id, 0) AS team_id, coalesce(strength, 0.0) AS strength,
         coalesce(price_sum, 0.0) AS price_sum, coalesce(buy_clicks_count, 0) AS buy_clicks_count,
         coalesce(hit_count, 0) AS hit_count, coalesce(game_clicks_count, 0) AS game_clicks_count,
         coalesce(ad_clicks_count, 0) AS ad_clicks_count, coalesce(hit_rate, 0.0) AS hit_rate, total_clicks,
         coalesce(platform_type, 'No Platform') AS platform_type, coalesce(country, 'No Country') AS country,
         ranking_class
  FROM user_profile
),
platform_codes AS (
  SELECT platform_type, CAST(row_number() OVER (ORDER BY platform_type) - 1 AS INTEGER) AS enc_platform_type
  FROM (SELECT DISTINCT platform_type FROM filled)
),
country_codes AS (
  SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS enc_country
  FROM (SELECT DISTINCT country FROM filled)
)
SELECT f.*, p.enc_platform_type, c.enc_country
FROM filled f JOIN platform_codes p USING (platform_type) JOIN country_codes c USING (country)
