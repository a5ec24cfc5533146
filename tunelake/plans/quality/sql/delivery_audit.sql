WITH positions AS (
    SELECT topic, partition_id, msg_offset, count(broker_ts) > 0 AS logged, count(DISTINCT processed_time) AS deliveries
    FROM topic_messages FULL JOIN ingest_receipts USING (topic, partition_id, msg_offset)
    WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN NOT logged THEN 'unknown'
        WHEN deliveries = 1 THEN 'once'
        WHEN deliveries > 1 THEN 'doubled'
        WHEN msg_offset < max(msg_offset) FILTER (deliveries > 0) OVER (PARTITION BY topic, partition_id) THEN 'lost'
        ELSE 'pending'
    END AS finding
    FROM positions
)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, finding,
       count(*) AS positions, sum(deliveries)::BIGINT AS deliveries
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
            - row_number() OVER (PARTITION BY topic, partition_id, finding ORDER BY msg_offset) AS stretch
    FROM judged
)
GROUP BY topic, partition_id, finding, stretch
