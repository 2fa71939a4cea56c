WITH seen AS (
  SELECT user_id, 'sessions' AS src FROM user_sessions WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'buy' FROM buy_clicks WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'game' FROM game_clicks WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'ad' FROM ad_clicks WHERE user_id IS NOT NULL
)
SELECT user_id, bool_or(src = 'sessions') AS in_sessions, bool_or(src = 'buy') AS in_buy,
       bool_or(src = 'game') AS in_game, bool_or(src = 'ad') AS in_ad
FROM seen WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id
