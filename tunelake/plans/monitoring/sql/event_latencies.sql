-- uses: all_events
SELECT topic, processed_time,
       epoch_ms(date_trunc('millisecond', processed_time)) - epoch_ms(date_trunc('millisecond', ts)) AS latency
FROM all_events
WHERE ts IS NOT NULL
