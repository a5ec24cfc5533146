-- uses: object_messages
SELECT topic, partition_id, msg_offset, broker_ts, payload,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(payload) THEN 'not_object'
            ELSE 'malformed' END AS reason
FROM topic_messages ANTI JOIN object_messages USING (topic, partition_id, msg_offset)
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
