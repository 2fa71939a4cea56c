SELECT user_id, count(ad_id) AS ad_clicks_count
FROM ad_clicks WHERE user_id IS NOT NULL GROUP BY user_id
