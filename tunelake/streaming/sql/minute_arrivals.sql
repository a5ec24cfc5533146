-- uses: all_events
-- Each minute's rows, and how many of them were staged after the watermark could have closed it.
SELECT topic, window_start, count(*) AS events,
       count(*) FILTER (latest_so_far >= window_start + INTERVAL 65 SECOND) AS may_be_late
FROM (
    SELECT topic, date_trunc('minute', ts) AS window_start, max(ts) OVER (ORDER BY processed_time) AS latest_so_far
    FROM all_events
    WHERE ts IS NOT NULL
)
GROUP BY ALL
