-- uses: slot_readings
SELECT slot, label['consumergroup'] AS consumergroup, label['topic'] AS topic, sum(value) AS lag,
       count(*) AS series_count
FROM slot_readings
WHERE metric = 'kafka_consumergroup_lag'
GROUP BY ALL
