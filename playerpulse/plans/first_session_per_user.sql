SELECT user_id, seq, user_session_id, team_id, platform_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM user_sessions WHERE user_id IS NOT NULL
) WHERE rn = 1
