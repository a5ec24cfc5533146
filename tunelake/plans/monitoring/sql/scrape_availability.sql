-- uses: series_samples
WITH scrapes AS (
    SELECT label['job'] AS job, label['instance'] AS instance, ts, max(value) AS value
    FROM series_samples
    WHERE metric = 'up'
    GROUP BY ALL
), due AS (
    SELECT job, instance, date_trunc('hour', slot) AS scrape_hour, count(*) AS expected
    FROM (
        SELECT job, instance, unnest(generate_series(
            time_bucket(INTERVAL 15 SECOND, min(ts)), (SELECT max(ts) FROM scrapes), INTERVAL 15 SECOND
        )) AS slot
        FROM scrapes
        GROUP BY job, instance
    )
    GROUP BY ALL
)
SELECT due.job, due.instance, scrape_hour, expected, count(ts) AS scrapes, greatest(expected - count(ts), 0) AS missed,
       count(*) FILTER (value <> 1) AS failures,
       count(*) FILTER (value = 1) / greatest(expected, count(ts)) AS availability,
       max(ts) FILTER (value <> 1) AS last_failure
FROM due
LEFT JOIN scrapes ON due.job IS NOT DISTINCT FROM scrapes.job AND due.instance IS NOT DISTINCT FROM scrapes.instance
    AND scrape_hour = date_trunc('hour', ts)
GROUP BY due.job, due.instance, scrape_hour, expected
