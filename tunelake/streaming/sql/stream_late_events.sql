-- uses: typed_messages
SELECT *, epoch_ms(watermark) - epoch_ms(ts) AS behind_ms,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE <= watermark AS missed_window
FROM (
    SELECT topic, partition_id, msg_offset, ts,
           max(ts) OVER (
               PARTITION BY topic, partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 SECOND AS watermark
    FROM typed_messages
)
WHERE ts <= watermark
