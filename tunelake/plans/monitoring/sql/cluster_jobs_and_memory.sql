-- uses: slot_readings
SELECT slot, sum(value) FILTER (ends_with(metric, 'Jobs')) AS running_jobs,
       sum(value) FILTER (ends_with(metric, 'Heap_Used')) AS heap_bytes,
       sum(value) FILTER (ends_with(metric, 'Managed_Used')) AS managed_bytes,
       sum(value) FILTER (ends_with(metric, 'Used')) AS total_bytes
FROM slot_readings
WHERE metric IN (
    'flink_jobmanager_numRunningJobs',
    'flink_taskmanager_Status_JVM_Memory_Heap_Used',
    'flink_taskmanager_Status_Flink_Memory_Managed_Used'
)
GROUP BY ALL
