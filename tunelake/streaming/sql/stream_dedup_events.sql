SELECT user_id, session_id, item_in_session, ts, level, artist, song, processed_time
FROM listen_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_id, item_in_session, ts
    ORDER BY processed_time, level NULLS LAST, artist NULLS LAST, song NULLS LAST
) = 1
