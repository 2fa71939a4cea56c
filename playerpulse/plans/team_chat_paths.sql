-- needs: chat_accepted
WITH created AS (
  SELECT DISTINCT user_id, chat_session_id, ts FROM chat_accepted WHERE source = 'chat_create'
),
owned AS (
  SELECT DISTINCT chat_session_id, team_id, ts FROM chat_accepted
  WHERE source = 'chat_create' AND team_id IN (28, 100, 82, 22, 18, 9, 77, 20, 66, 57)
)
SELECT c.user_id, c.chat_session_id, o.team_id, c.ts AS created_ts, o.ts AS owned_ts
FROM created c JOIN owned o ON o.chat_session_id = c.chat_session_id
