-- needs: chat_accepted, most_active_teams
WITH owned AS (
  SELECT DISTINCT chat_session_id, team_id FROM chat_accepted WHERE source = 'chat_create'
),
edges AS (
  SELECT DISTINCT source, user_id, chat_session_id, ts FROM chat_accepted WHERE source IN ('chat_join', 'chat_leave')
),
per_session AS (
  SELECT chat_session_id, count(*) FILTER (WHERE source = 'chat_join') AS joins,
         count(*) FILTER (WHERE source = 'chat_leave') AS leaves
  FROM edges GROUP BY chat_session_id
),
sessions AS (
  SELECT o.team_id, count(*) AS chat_sessions, CAST(coalesce(sum(p.joins), 0) AS BIGINT) AS joins,
         CAST(coalesce(sum(p.leaves), 0) AS BIGINT) AS leaves
  FROM owned o LEFT JOIN per_session p USING (chat_session_id) GROUP BY o.team_id
),
creators AS (
  SELECT team_id, count(DISTINCT user_id) AS creators FROM chat_accepted WHERE source = 'chat_create' GROUP BY team_id
)
SELECT s.team_id, s.chat_sessions, coalesce(c.creators, 0) AS creators, s.joins, s.leaves, r.rank AS click_rank
FROM sessions s LEFT JOIN creators c USING (team_id) LEFT JOIN most_active_teams r USING (team_id)
