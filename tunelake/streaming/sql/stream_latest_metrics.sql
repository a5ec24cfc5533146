-- uses: series_samples
SELECT metric, label_text, max(ts) AS ts, arg_max(value, ts) AS value
FROM series_samples
GROUP BY metric, label_text
HAVING max(series_samples.ts) > (SELECT max(ts) - INTERVAL 5 MINUTE FROM series_samples)
