-- uses: all_events
SELECT topic, date_trunc('hour', ts) AS event_hour, count(*) AS events, count(*) / 3600 AS per_second,
       max(in_second) AS peak_per_second
FROM (SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('second', ts)) AS in_second FROM all_events)
WHERE ts IS NOT NULL
GROUP BY ALL
