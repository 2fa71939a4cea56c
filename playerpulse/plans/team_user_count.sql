-- needs: first_session_per_user
WITH registered AS (SELECT user_id FROM users WHERE user_id IS NOT NULL),
players AS (
  SELECT coalesce(r.user_id, f.user_id) AS user_id, f.team_id
  FROM registered r FULL JOIN first_session_per_user f ON r.user_id = f.user_id
  WHERE r.user_id IS NOT NULL OR f.user_id IS NOT NULL
),
with_teams AS (
  SELECT coalesce(p.team_id, t.team_id) AS team_id, p.user_id
  FROM players p FULL JOIN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) t ON p.team_id = t.team_id
)
SELECT team_id, count(user_id) AS users_count FROM with_teams WHERE team_id IS NOT NULL GROUP BY team_id
