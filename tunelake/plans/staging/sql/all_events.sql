-- The columns that the three staging tables share, with the table's name.
SELECT 'listen_events' AS topic, user_id, session_id, item_in_session, ts, level, processed_time FROM listen_events
UNION ALL
SELECT 'page_view_events', user_id, session_id, item_in_session, ts, level, processed_time FROM page_view_events
UNION ALL
SELECT 'auth_events', user_id, session_id, item_in_session, ts, level, processed_time FROM auth_events
