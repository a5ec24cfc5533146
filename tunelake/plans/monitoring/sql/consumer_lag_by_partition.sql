-- uses: slot_readings
WITH named AS (
    SELECT metric, slot, label['consumergroup'] AS consumergroup, label['topic'] AS topic,
           label['partition'] AS partition_label, max(value) AS value
    FROM slot_readings
    GROUP BY ALL
)
SELECT slot, consumergroup, topic, partition_label, value AS lag, committed_offset, end_offset,
       CASE WHEN committed_offset >= 0 THEN end_offset - committed_offset END AS offset_lag
FROM named own, LATERAL (
    SELECT max(other.value) FILTER (
               other.metric = 'kafka_consumergroup_current_offset'
               AND other.consumergroup IS NOT DISTINCT FROM own.consumergroup
           ) AS committed_offset,
           max(other.value) FILTER (other.metric = 'kafka_topic_partition_current_offset') AS end_offset
    FROM named other
    WHERE other.slot = own.slot AND other.topic IS NOT DISTINCT FROM own.topic
      AND other.partition_label IS NOT DISTINCT FROM own.partition_label
)
WHERE metric = 'kafka_consumergroup_lag'
