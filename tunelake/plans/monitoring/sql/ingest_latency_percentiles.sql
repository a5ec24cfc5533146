-- uses: event_latencies
SELECT topic, processed_date, len(sorted) AS events,
       sorted[(50 * events + 99) // 100] AS p50_ms,
       sorted[(95 * events + 99) // 100] AS p95_ms,
       sorted[(99 * events + 99) // 100] AS p99_ms,
       sorted[-1] AS max_ms, len([latency FOR latency IN sorted IF latency > 5000]) AS over_five_seconds
FROM (
    SELECT topic, processed_time::DATE AS processed_date, list(latency ORDER BY latency) AS sorted
    FROM event_latencies
    GROUP BY ALL
)
