SELECT date_trunc('hour', ts) AS event_hour, level, count(*) AS attempts, count(*) FILTER (success) AS successes,
       avg(success::INTEGER) AS success_rate
FROM (SELECT DISTINCT user_id, session_id, item_in_session, ts, level, success FROM auth_events)
WHERE ts IS NOT NULL AND success IS NOT NULL
GROUP BY ALL
