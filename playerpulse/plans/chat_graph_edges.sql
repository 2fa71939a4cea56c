-- needs: chat_accepted
SELECT DISTINCT * FROM (
  SELECT 'CreatesSession' AS edge_type, user_id AS src_id, chat_session_id AS dst_id, ts FROM chat_accepted WHERE source = 'chat_create'
  UNION ALL SELECT 'OwnedBy', chat_session_id, team_id, ts FROM chat_accepted WHERE source = 'chat_create'
  UNION ALL SELECT 'Join', user_id, chat_session_id, ts FROM chat_accepted WHERE source = 'chat_join'
  UNION ALL SELECT 'Leaves', user_id, chat_session_id, ts FROM chat_accepted WHERE source = 'chat_leave'
)
