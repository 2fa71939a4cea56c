SELECT user_id, coalesce(sum(price), 0.0) AS price_sum, count(buy_id) AS buy_clicks_count
FROM buy_clicks WHERE user_id IS NOT NULL GROUP BY user_id
