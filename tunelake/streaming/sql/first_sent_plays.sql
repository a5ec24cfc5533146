-- uses: staged_messages
-- Of every play among the messages, the copy that reached the broker first.
SELECT *, broker_ts AS processed_time
FROM staged_messages
WHERE topic = 'listen_events'
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_id, item_in_session, ts ORDER BY broker_ts, partition_id, msg_offset
) = 1
