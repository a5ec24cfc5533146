SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (hole > 0) AS holes, sum(hole)::BIGINT AS missing_offsets, max(hole) AS largest_hole,
       count(payload) FILTER (sending > 1) AS resent
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1, 0) AS hole,
           row_number() OVER (PARTITION BY topic, payload ORDER BY broker_ts, partition_id, msg_offset) AS sending
    FROM topic_messages
)
GROUP BY ALL
