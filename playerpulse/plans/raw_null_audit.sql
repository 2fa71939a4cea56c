SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'users' AS table_name, 'signup_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE signup_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'users' AS table_name, 'nick' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE nick IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(nick, '^\s*$')) AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'users' AS table_name, 'twitter' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE twitter IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(twitter, '^\s*$')) AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'users' AS table_name, 'dob' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE dob IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'users' AS table_name, 'country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(country, '^\s*$')) AS BIGINT) AS blanks FROM users
UNION ALL
SELECT 'user_sessions' AS table_name, 'user_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'seq' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seq IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'session_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE session_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'assignment_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE assignment_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'session_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE session_type IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(session_type, '^\s*$')) AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'team_level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_level IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'user_sessions' AS table_name, 'platform_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE platform_type IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(platform_type, '^\s*$')) AS BIGINT) AS blanks FROM user_sessions
UNION ALL
SELECT 'teams' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(name, '^\s*$')) AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'team_creation_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_creation_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'team_end_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_end_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'strength' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE strength IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'current_level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE current_level IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM teams
UNION ALL
SELECT 'game_clicks' AS table_name, 'click_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE click_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'click_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE click_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'user_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'is_hit' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_hit IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'game_clicks' AS table_name, 'team_level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_level IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM game_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'tx_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tx_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'buy_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE buy_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'user_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'buy_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE buy_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'buy_clicks' AS table_name, 'price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM buy_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'tx_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tx_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'ad_ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ad_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'user_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'ad_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ad_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'ad_category' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ad_category IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(ad_category, '^\s*$')) AS BIGINT) AS blanks FROM ad_clicks
UNION ALL
SELECT 'chat_create' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(user_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_create
UNION ALL
SELECT 'chat_create' AS table_name, 'team_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE team_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(team_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_create
UNION ALL
SELECT 'chat_create' AS table_name, 'chat_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE chat_session_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(chat_session_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_create
UNION ALL
SELECT 'chat_create' AS table_name, 'ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(ts, '^\s*$')) AS BIGINT) AS blanks FROM chat_create
UNION ALL
SELECT 'chat_join' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(user_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_join
UNION ALL
SELECT 'chat_join' AS table_name, 'chat_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE chat_session_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(chat_session_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_join
UNION ALL
SELECT 'chat_join' AS table_name, 'ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(ts, '^\s*$')) AS BIGINT) AS blanks FROM chat_join
UNION ALL
SELECT 'chat_leave' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(user_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_leave
UNION ALL
SELECT 'chat_leave' AS table_name, 'chat_session_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE chat_session_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(chat_session_id, '^\s*$')) AS BIGINT) AS blanks FROM chat_leave
UNION ALL
SELECT 'chat_leave' AS table_name, 'ts' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(ts, '^\s*$')) AS BIGINT) AS blanks FROM chat_leave
UNION ALL
SELECT 'gazetteer' AS table_name, 'country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(country, '^\s*$')) AS BIGINT) AS blanks FROM gazetteer
UNION ALL
SELECT 'gazetteer' AS table_name, 'latitude' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM gazetteer
UNION ALL
SELECT 'gazetteer' AS table_name, 'longitude' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE longitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM gazetteer
