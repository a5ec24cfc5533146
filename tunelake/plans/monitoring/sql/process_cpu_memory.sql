-- uses: slot_readings
SELECT slot, split_part(metric, '_', 2) AS role, label['instance'] AS instance, label['tm_id'] AS tm_id,
       max(value) FILTER (ends_with(metric, 'CPU_Load')) AS cpu_load,
       max(value) FILTER (ends_with(metric, 'Heap_Used')) AS heap_bytes,
       max(value) FILTER (ends_with(metric, 'Managed_Used')) AS managed_bytes
FROM slot_readings
WHERE regexp_full_match(
    metric, 'flink_(jobmanager|taskmanager)_Status_(JVM_CPU_Load|JVM_Memory_Heap_Used|Flink_Memory_Managed_Used)'
)
GROUP BY ALL
