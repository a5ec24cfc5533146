-- uses: slot_readings
SELECT slot, breakdown, member,
       sum(value) FILTER (ends_with(metric, 'PerSecond')) AS records_per_second,
       sum(value) FILTER (NOT ends_with(metric, 'PerSecond')) AS records_total
FROM (
    SELECT *, unnest(['total', 'operator', 'instance']) AS breakdown,
           unnest([NULL, label['operator_name'], label['instance']]) AS member
    FROM slot_readings
    WHERE regexp_full_match(metric, 'flink_taskmanager_job_task_operator_numRecordsOut(PerSecond)?')
      AND starts_with(label['operator_name'], 'Source')
)
GROUP BY ALL
