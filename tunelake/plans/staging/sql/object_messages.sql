-- The event topics' messages whose payload is one JSON object.
SELECT topic, partition_id, msg_offset, broker_ts, try_cast(payload AS JSON) AS body
FROM topic_messages
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
  AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
