-- uses: series_samples
WITH reports AS (
    SELECT label['instance'] AS instance, ts, max(value) AS jobs
    FROM series_samples
    WHERE metric = 'flink_jobmanager_numRunningJobs'
    GROUP BY ALL
)
SELECT instance, min(ts) AS started_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS recovery_seconds, count(*) AS samples
FROM (SELECT *, min(ts) FILTER (jobs <> 0) OVER (PARTITION BY instance ORDER BY ts DESC) AS recovered_at FROM reports)
WHERE jobs = 0
GROUP BY instance, recovered_at
