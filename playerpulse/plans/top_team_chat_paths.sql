-- needs: chat_accepted, most_active_teams
WITH created AS (
  SELECT DISTINCT user_id, chat_session_id, ts FROM chat_accepted WHERE source = 'chat_create'
),
owned AS (
  SELECT DISTINCT chat_session_id, team_id, ts FROM chat_accepted WHERE source = 'chat_create'
)
SELECT c.user_id, c.chat_session_id, o.team_id, c.ts AS created_ts, o.ts AS owned_ts, t.rank AS team_rank
FROM created c JOIN owned o ON o.chat_session_id = c.chat_session_id
JOIN most_active_teams t ON t.team_id = o.team_id AND t.rank < 10
