-- needs: user_profile
WITH c AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE signup_ts IS NULL) AS signup_ts,
         count(*) FILTER (WHERE nick IS NULL) AS nick, count(*) FILTER (WHERE twitter IS NULL) AS twitter,
         count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE team_id IS NULL) AS team_id, count(*) FILTER (WHERE platform_type IS NULL) AS platform_type,
         count(*) FILTER (WHERE strength IS NULL) AS strength, count(*) FILTER (WHERE price_sum IS NULL) AS price_sum,
         count(*) FILTER (WHERE buy_clicks_count IS NULL) AS buy_clicks_count,
         count(*) FILTER (WHERE hit_count IS NULL) AS hit_count,
         count(*) FILTER (WHERE game_clicks_count IS NULL) AS game_clicks_count,
         count(*) FILTER (WHERE ad_clicks_count IS NULL) AS ad_clicks_count,
         count(*) FILTER (WHERE hit_rate IS NULL) AS hit_rate, count(*) FILTER (WHERE ranking_class IS NULL) AS ranking_class,
         count(*) FILTER (WHERE total_clicks IS NULL) AS total_clicks
  FROM user_profile
)
SELECT column_name, nulls, nulls > 0 AS has_nulls
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE nulls)
