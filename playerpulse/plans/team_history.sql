WITH starts AS (
    SELECT user_id, session_ts, team_id, user_session_id,
        coalesce(team_id <> lag(team_id) OVER (PARTITION BY user_id ORDER BY session_ts, team_id), true) AS moved
    FROM user_sessions WHERE session_type = 'start' AND team_id IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY user_id ORDER BY session_ts, team_id RANGE UNBOUNDED PRECEDING) AS stint FROM starts
), stints AS (
    SELECT user_id, CAST(stint AS INTEGER) AS stint, any_value(team_id) AS team_id, min(session_ts) AS from_ts, count(DISTINCT user_session_id) AS sessions
    FROM numbered GROUP BY user_id, stint
), spans AS (SELECT *, lead(from_ts) OVER (PARTITION BY user_id ORDER BY stint) AS to_ts FROM stints),
clicks AS (SELECT DISTINCT ON (click_id) * FROM game_clicks)
SELECT s.user_id, stint, s.team_id, from_ts, to_ts, sessions, count(click_id) AS game_clicks, CAST(coalesce(sum(is_hit), 0) AS BIGINT) AS hits
FROM spans s LEFT JOIN clicks c ON c.user_id = s.user_id AND click_ts >= from_ts AND (click_ts < to_ts OR to_ts IS NULL)
GROUP BY ALL
