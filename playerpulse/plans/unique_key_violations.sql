-- needs: chat_accepted
SELECT 'user' AS entity, user_id AS id, count(*) AS rows FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'team', team_id, count(*) FROM teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL
SELECT 'chat_session', chat_session_id, count(*) FROM (
  SELECT DISTINCT chat_session_id, user_id, team_id, ts FROM chat_accepted WHERE source = 'chat_create'
) GROUP BY chat_session_id HAVING count(*) > 1
