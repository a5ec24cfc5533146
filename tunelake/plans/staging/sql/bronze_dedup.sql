-- uses: all_events
SELECT *, count(*) OVER event AS copies
FROM all_events
WINDOW event AS (PARTITION BY topic, user_id, session_id, item_in_session, ts)
QUALIFY row_number() OVER (event ORDER BY processed_time, level NULLS LAST) = 1
