-- uses: typed_messages
SELECT topic, date_trunc('hour', broker_ts) AS arrival_hour, count(*) AS messages, avg(delay) AS mean_ms,
       max(delay) AS max_ms, count(*) FILTER (delay > 100) AS over_target, count(*) FILTER (delay < 0) AS ahead_of_clock
FROM (SELECT *, epoch_us(broker_ts) // 1000 - epoch_us(ts) // 1000 AS delay FROM typed_messages WHERE ts IS NOT NULL)
GROUP BY ALL
