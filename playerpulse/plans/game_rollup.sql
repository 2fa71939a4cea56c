SELECT user_id, CAST(coalesce(sum(is_hit), 0) AS BIGINT) AS hit_count, count(click_id) AS game_clicks_count
FROM game_clicks WHERE user_id IS NOT NULL GROUP BY user_id
