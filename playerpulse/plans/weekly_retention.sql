WITH seen AS (SELECT DISTINCT user_id, date_trunc('week', session_ts)::DATE AS week FROM user_sessions WHERE user_id IS NOT NULL),
starts AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_players FROM starts GROUP BY cohort_week),
grid AS (
    SELECT cohort_week, cohort_players,
        unnest(range(0, date_diff('day', cohort_week, (SELECT date_trunc('week', max(session_ts))::DATE FROM user_sessions)) // 7 + 1)) AS weeks_since
    FROM cohorts
), active AS (
    SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_since, count(*) AS n FROM seen JOIN starts USING (user_id) GROUP BY ALL
)
SELECT cohort_week, CAST(weeks_since AS INTEGER) AS weeks_since, cohort_players, coalesce(n, 0) AS active_players,
    coalesce(n, 0) / cohort_players AS retention
FROM grid LEFT JOIN active USING (cohort_week, weeks_since)
