WITH failed AS (SELECT DISTINCT session_id, item_in_session, ts FROM auth_events WHERE NOT success)
SELECT alert.session_id, alert.ts AS alert_ts, min(failed.ts) AS first_failure_ts, count(*) AS failures
FROM (SELECT DISTINCT session_id, ts FROM failed) alert
JOIN failed ON failed.session_id = alert.session_id AND failed.ts > alert.ts - INTERVAL 5 MINUTE AND failed.ts <= alert.ts
GROUP BY ALL
HAVING count(*) >= 3
