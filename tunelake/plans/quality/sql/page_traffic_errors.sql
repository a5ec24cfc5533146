SELECT ts::DATE AS event_date, page, method, count(*) AS requests,
       count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors,
       (client_errors + server_errors) / requests AS error_rate,
       count(DISTINCT session_id) FILTER (status // 100 IN (4, 5)) AS affected_sessions
FROM (SELECT DISTINCT session_id, item_in_session, ts, page, method, status FROM page_view_events)
WHERE ts IS NOT NULL
GROUP BY event_date, page, method
