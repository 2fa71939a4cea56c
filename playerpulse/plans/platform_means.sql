-- needs: user_profile
SELECT platform_type, avg(age) AS age, avg(strength) AS strength, avg(price_sum) AS price_sum,
       avg(buy_clicks_count) AS buy_clicks_count, avg(hit_count) AS hit_count,
       avg(game_clicks_count) AS game_clicks_count, avg(ad_clicks_count) AS ad_clicks_count,
       avg(hit_rate) AS hit_rate, avg(total_clicks) AS total_clicks
FROM user_profile WHERE platform_type IS NOT NULL GROUP BY platform_type
