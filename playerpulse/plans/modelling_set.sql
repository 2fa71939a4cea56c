-- needs: modelling_active, hit_rate_fences
SELECT user_id, age, team_id, strength, price_sum, buy_clicks_count, hit_count, game_clicks_count,
       ad_clicks_count, hit_rate, total_clicks, enc_platform_type, enc_country, ranking_class
FROM modelling_active, hit_rate_fences f
WHERE modelling_active.hit_rate >= f.lower_fence AND modelling_active.hit_rate <= f.upper_fence
  AND age IS NOT NULL AND total_clicks IS NOT NULL
