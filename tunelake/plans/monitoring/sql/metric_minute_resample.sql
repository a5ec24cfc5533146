-- uses: series_samples
SELECT metric, label_text, eval_time, max(ts) AS sample_ts, arg_max(value, ts) AS value
FROM (
    SELECT *, unnest(range(date_trunc('minute', ts), ts + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE)) AS eval_time
    FROM series_samples
)
WHERE ts <= eval_time
GROUP BY ALL
