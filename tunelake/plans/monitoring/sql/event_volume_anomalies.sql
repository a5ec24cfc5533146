-- uses: all_events
WITH once AS (
    SELECT DISTINCT topic, user_id, session_id, item_in_session, ts, date_trunc('hour', ts) AS event_hour
    FROM all_events
    WHERE ts IS NOT NULL
), hours AS (
    SELECT topic, event_hour, count(ts) AS events
    FROM (
        SELECT topic, unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
        FROM once
        GROUP BY topic
    )
    LEFT JOIN once USING (topic, event_hour)
    GROUP BY ALL
)
SELECT own.topic, own.event_hour, own.events, avg(past.events) AS expected,
       (own.events - avg(past.events)) / greatest(stddev_samp(past.events), 1) AS score
FROM hours own
JOIN hours past ON past.topic = own.topic AND hour(past.event_hour) = hour(own.event_hour)
               AND own.event_hour::DATE - past.event_hour::DATE BETWEEN 1 AND 7
GROUP BY own.topic, own.event_hour, own.events
HAVING count(*) = 7
