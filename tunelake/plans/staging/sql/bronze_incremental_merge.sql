SELECT ts::DATE AS event_date, count(*) AS events,
       count(*) FILTER (first_staged::DATE > ts::DATE) AS late_events,
       max(first_staged) AS last_processed
FROM (
    SELECT ts, min(processed_time) AS first_staged
    FROM page_view_events
    GROUP BY user_id, session_id, item_in_session, ts
)
GROUP BY ALL
