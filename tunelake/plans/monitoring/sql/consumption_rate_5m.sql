-- uses: series_samples
WITH windows AS (
    SELECT *, lag(value) OVER (PARTITION BY label_text, eval_time ORDER BY ts) AS before
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 15 SECOND, ts), ts + INTERVAL 5 MINUTE, INTERVAL 15 SECOND)) AS eval_time
        FROM series_samples
        WHERE metric = 'kafka_consumergroup_current_offset' AND value >= 0
    )
    WHERE ts <= eval_time
), rates AS (
    SELECT eval_time, label,
           sum(if(value < before, value, value - before)) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
    FROM windows
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT eval_time, label['consumergroup'] AS consumergroup, label['topic'] AS topic,
       sum(rate) AS messages_per_second, count(*) AS series_count
FROM rates
GROUP BY ALL
