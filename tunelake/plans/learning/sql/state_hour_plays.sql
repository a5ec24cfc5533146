-- Distinct plays per known state and hour.
SELECT state_code, date_trunc('hour', ts) AS event_hour, count(*) AS plays
FROM (SELECT DISTINCT user_id, session_id, item_in_session, ts, state FROM listen_events WHERE ts IS NOT NULL)
JOIN state_codes ON state_code = state
GROUP BY ALL
