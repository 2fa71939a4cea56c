WITH raw AS (
  SELECT 'chat_create' AS source, user_id, team_id, chat_session_id, ts FROM chat_create
  UNION ALL SELECT 'chat_join', user_id, NULL, chat_session_id, ts FROM chat_join
  UNION ALL SELECT 'chat_leave', user_id, NULL, chat_session_id, ts FROM chat_leave
),
checked AS (
  SELECT *,
    coalesce(regexp_matches(user_id, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'), false)
    AND coalesce(regexp_matches(chat_session_id, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'), false)
    AND (source <> 'chat_create' OR coalesce(regexp_matches(team_id, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'), false)) AS ids_ok,
    ts IS NULL OR ts = '' AS ts_missing
  FROM raw
)
SELECT source,
       CAST(regexp_extract(user_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS user_id,
       CAST(regexp_extract(team_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS team_id,
       CAST(regexp_extract(chat_session_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS chat_session_id,
       ts
FROM checked WHERE ids_ok AND NOT ts_missing
