-- uses: all_events
SELECT start_date, count(*) AS sessions, avg(seconds) AS average_seconds, max(seconds) AS longest_seconds
FROM (
    SELECT min(ts)::DATE AS start_date, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
    FROM all_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY session_id
)
GROUP BY ALL
