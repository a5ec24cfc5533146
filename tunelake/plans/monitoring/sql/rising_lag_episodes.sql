-- uses: series_samples
WITH marked AS (
    SELECT *, coalesce(value > lag(value) OVER (PARTITION BY label_text ORDER BY ts), false) AS rose
    FROM series_samples
    WHERE metric = 'kafka_consumergroup_lag' AND value >= 0
)
SELECT label['consumergroup'] AS consumergroup, label['topic'] AS topic, label['partition'] AS partition_label,
       started_at, max(ts) AS peaked_at, min(value) AS start_lag, max(value) AS peak_lag, count(*) AS samples
FROM (SELECT *, max(ts) FILTER (NOT rose) OVER (PARTITION BY label_text ORDER BY ts) AS started_at FROM marked)
GROUP BY label, started_at
HAVING count(*) >= 5
