WITH plays AS (
    SELECT user_id, ts, level FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_level) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', min(ts))::DATE AS cohort_week, first(level ORDER BY ts, level) AS first_level
        FROM plays
        GROUP BY user_id
    )
)
SELECT cohort_week, first_level, ((ts::DATE - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM plays JOIN members USING (user_id)
GROUP BY cohort_week, first_level, weeks_since, cohort_users
