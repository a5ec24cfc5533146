-- uses: staged_messages
SELECT topic, count(*) AS messages, count(was_repaired) AS transformed, messages - transformed AS skipped,
       count(*) FILTER (was_repaired) AS repaired, max(ts) AS latest_ts
FROM topic_messages LEFT JOIN staged_messages USING (topic, partition_id, msg_offset)
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
GROUP BY topic
