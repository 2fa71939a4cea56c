WITH sessions AS (
    SELECT user_session_id, lower(regexp_replace(arg_min(struct_pack(p := platform_type), seq).p, '^\s+|\s+$', '', 'g')) AS platform
    FROM user_sessions GROUP BY user_session_id
), bought AS (
    SELECT date_trunc('month', buy_ts)::DATE AS month, platform, buy_id AS item, user_id, price
    FROM (SELECT DISTINCT ON (tx_id) * FROM buy_clicks) LEFT JOIN sessions USING (user_session_id)
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(platform) = 0 THEN 'platform' END,
        CASE WHEN grouping(item) = 0 THEN 'item' END), ''), 'total') AS breakdown,
    month, platform, item, count(*) AS purchases, count(DISTINCT user_id) AS paying_players, coalesce(sum(price), 0.0) AS revenue
FROM bought GROUP BY CUBE (month, platform, item)
