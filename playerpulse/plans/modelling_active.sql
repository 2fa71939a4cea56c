-- needs: modelling_filled
SELECT * FROM modelling_filled
WHERE NOT (team_id = 0 AND strength = 0 AND game_clicks_count = 0 AND buy_clicks_count = 0)
