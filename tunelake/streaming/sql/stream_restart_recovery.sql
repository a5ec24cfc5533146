-- uses: object_messages
SELECT topic, partition_id, count(*) AS staged_rows, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM object_messages
GROUP BY ALL
