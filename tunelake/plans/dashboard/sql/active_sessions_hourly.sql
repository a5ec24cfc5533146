-- uses: all_events
SELECT date_trunc('hour', ts) AS event_hour, count(DISTINCT session_id) AS active_sessions,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) FILTER (ts = session_start) AS started_sessions
FROM (SELECT *, min(ts) OVER (PARTITION BY session_id) AS session_start FROM all_events WHERE ts IS NOT NULL)
GROUP BY ALL
