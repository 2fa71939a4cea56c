-- needs: chat_accepted
WITH timed AS (SELECT *, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS moment FROM chat_accepted WHERE regexp_full_match(ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
SELECT chat_session_id,
    min(moment) FILTER (source = 'chat_create') AS created_at, min(moment) FILTER (source = 'chat_join') AS first_join,
    max(moment) FILTER (source = 'chat_leave') AS last_leave, count(DISTINCT user_id) AS participants,
    date_diff('second', created_at, last_leave) AS active_seconds
FROM timed WHERE moment IS NOT NULL GROUP BY chat_session_id
