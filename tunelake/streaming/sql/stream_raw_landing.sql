-- uses: object_messages
SELECT topic, partition_id, msg_offset, broker_ts, broker_ts::DATE AS arrival_date, payload,
       (topic, partition_id, msg_offset) IN (SELECT topic, partition_id, msg_offset FROM object_messages) AS staged
FROM topic_messages
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
