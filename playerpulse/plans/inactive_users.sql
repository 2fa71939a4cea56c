-- needs: user_profile
SELECT user_id, ad_clicks_count FROM user_profile
WHERE coalesce(team_id, 0) = 0 AND coalesce(strength, 0) = 0
  AND coalesce(game_clicks_count, 0) = 0 AND coalesce(buy_clicks_count, 0) = 0
