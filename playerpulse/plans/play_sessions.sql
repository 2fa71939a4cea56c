WITH sessions AS (
    SELECT user_session_id, arg_min(struct_pack(u := user_id, t := team_id, p := platform_type), seq) AS f,
        min(session_ts) FILTER (session_type = 'start') AS started_at, max(session_ts) FILTER (session_type = 'end') AS ended_at
    FROM user_sessions GROUP BY user_session_id
),
g AS (SELECT user_session_id, count(*) AS n, sum(is_hit) AS hits FROM (SELECT DISTINCT * FROM game_clicks) GROUP BY user_session_id),
a AS (SELECT user_session_id, count(DISTINCT tx_id) AS n FROM ad_clicks GROUP BY user_session_id),
b AS (SELECT user_session_id, count(*) AS n, sum(price) AS revenue FROM (SELECT DISTINCT * FROM buy_clicks) GROUP BY user_session_id)
SELECT user_session_id, f.u AS user_id, f.t AS team_id, f.p AS platform_type, started_at, ended_at,
    CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds,
    coalesce(g.n, 0) AS game_clicks, CAST(coalesce(hits, 0) AS BIGINT) AS hits, coalesce(a.n, 0) AS ad_clicks,
    coalesce(b.n, 0) AS purchases, coalesce(revenue, 0.0) AS revenue
FROM sessions LEFT JOIN g USING (user_session_id) LEFT JOIN a USING (user_session_id) LEFT JOIN b USING (user_session_id)
