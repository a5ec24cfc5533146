WITH log AS (
    SELECT *, broker_ts::DATE = (max(broker_ts) OVER ())::DATE AS on_last_day
    FROM topic_messages
    WHERE topic IN ('listen_events', 'page_view_events', 'auth_events')
), consumed AS (
    SELECT *, 1 + (bool_or(on_last_day) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset))::INTEGER AS in_run
    FROM log
)
SELECT run, 'staging-ingest' AS consumergroup, topic, partition_id,
       max(msg_offset) FILTER (in_run <= run) + 1 AS committed_offset, max(msg_offset) + 1 AS end_offset,
       end_offset - committed_offset AS lag
FROM (SELECT *, unnest([1, 2]) AS run FROM consumed)
GROUP BY run, topic, partition_id
