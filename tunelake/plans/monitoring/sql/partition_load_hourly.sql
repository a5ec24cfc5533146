SELECT *, messages / avg(messages) OVER (PARTITION BY topic, arrival_hour) AS imbalance
FROM (
    SELECT topic, partition_id, arrival_hour, count(msg_offset) AS messages,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT topic, partition_id FROM topic_messages)
    JOIN (SELECT DISTINCT topic, date_trunc('hour', broker_ts) AS arrival_hour FROM topic_messages) USING (topic)
    LEFT JOIN (SELECT *, date_trunc('hour', broker_ts) AS arrival_hour FROM topic_messages)
        USING (topic, partition_id, arrival_hour)
    GROUP BY ALL
)
