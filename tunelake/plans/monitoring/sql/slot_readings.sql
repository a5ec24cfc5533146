-- uses: series_samples
SELECT *, time_bucket(INTERVAL 15 SECOND, ts) AS slot
FROM series_samples
QUALIFY ts = max(ts) OVER (PARTITION BY metric, label_text, slot)
