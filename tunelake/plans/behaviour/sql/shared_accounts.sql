SELECT user_id, count(*) AS active_hours, count(*) FILTER (shared) AS shared_hours, max(sessions) AS most_sessions,
       max(places) AS most_places, max(event_hour) FILTER (shared) AS last_shared_hour
FROM (
    SELECT user_id, date_trunc('hour', ts) AS event_hour, count(DISTINCT session_id) AS sessions,
           count(DISTINCT (state, city)) AS places, sessions > 1 AND places > 1 AS shared
    FROM (SELECT user_id, session_id, ts, state, city FROM listen_events)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY user_id, event_hour
)
GROUP BY user_id
HAVING shared_hours > 0
