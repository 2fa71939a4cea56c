-- needs: chat_accepted
SELECT DISTINCT * FROM (
  SELECT 'User' AS label, user_id AS id FROM chat_accepted
  UNION ALL SELECT 'Team', team_id FROM chat_accepted WHERE source = 'chat_create'
  UNION ALL SELECT 'TeamChatSession', chat_session_id FROM chat_accepted
)
