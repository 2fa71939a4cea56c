WITH events AS (
    SELECT user_id, session_ts AS ts FROM user_sessions UNION ALL SELECT user_id, click_ts FROM game_clicks
    UNION ALL SELECT user_id, buy_ts FROM buy_clicks UNION ALL SELECT user_id, ad_ts FROM ad_clicks
), days AS (
    SELECT CAST(unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM events
), firsts AS (SELECT user_id, min(ts)::DATE AS day FROM events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT day,
    (SELECT count(DISTINCT user_id) FROM events WHERE ts::DATE = day) AS active_players,
    (SELECT count(*) FROM firsts WHERE firsts.day = days.day) AS new_players,
    (SELECT count(DISTINCT click_id) FROM game_clicks WHERE click_ts::DATE = day) AS game_clicks,
    (SELECT count(DISTINCT tx_id) FROM ad_clicks WHERE ad_ts::DATE = day) AS ad_clicks,
    (SELECT count(DISTINCT tx_id) FROM buy_clicks WHERE buy_ts::DATE = day) AS purchases,
    (SELECT coalesce(sum(price), 0.0) FROM (SELECT DISTINCT tx_id, buy_ts, price FROM buy_clicks) WHERE buy_ts::DATE = day) AS revenue
FROM days
