-- needs: user_profile
SELECT team_id, count(*) AS profiles, CAST(coalesce(sum(total_clicks), 0) AS BIGINT) AS total_clicks
FROM user_profile WHERE team_id IS NOT NULL GROUP BY team_id
