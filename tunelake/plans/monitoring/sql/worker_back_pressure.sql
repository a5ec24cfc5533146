WITH readings AS (
    SELECT time_bucket(INTERVAL 15 SECOND, ts) AS slot, map_from_entries(pairs) AS label, value,
           metric = 'flink_taskmanager_Status_JVM_Memory_Direct_MemoryUsed' AS is_direct,
           metric = 'flink_taskmanager_job_task_buffers_inPoolUsage' AS is_in,
           metric = 'flink_taskmanager_job_task_buffers_outPoolUsage' AS is_out
    FROM (
        SELECT *, list_sort([pair FOR pair IN labels IF pair.name IS NOT NULL AND pair.value IS NOT NULL]) AS pairs
        FROM network_samples
        WHERE isfinite(value)
    )
    QUALIFY row_number() OVER (PARTITION BY metric, pairs, slot ORDER BY ts DESC, value DESC) = 1
)
SELECT slot, label['instance'] AS instance, label['tm_id'] AS tm_id, max(value) FILTER (is_direct) AS direct_bytes,
       max(value) FILTER (is_in) AS in_pool_usage, max(value) FILTER (is_out) AS out_pool_usage,
       first(label['task_name'] ORDER BY value DESC, label['task_name']) FILTER (NOT is_direct) AS fullest_task,
       count(DISTINCT [label['task_name'], label['subtask_index']]) FILTER (NOT is_direct AND value >= 0.9)
           AS pressured_tasks
FROM readings
WHERE is_direct OR is_in OR is_out
GROUP BY ALL
