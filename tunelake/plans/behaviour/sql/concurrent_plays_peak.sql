-- The peak is reached when a play starts or an hour begins, so the running plays are counted at those instants.
WITH plays AS (
    SELECT ts, ts + to_seconds(ceil(duration)) AS ends
    FROM (SELECT DISTINCT user_id, session_id, item_in_session, ts, duration FROM listen_events)
    WHERE ts IS NOT NULL AND duration > 0 AND duration <= 86400
), instants AS (
    SELECT ts AS moment FROM plays
    UNION SELECT unnest(generate_series(date_trunc('hour', ts), ends, INTERVAL 1 HOUR)) FROM plays
)
SELECT date_trunc('hour', moment) AS event_hour, max(running) AS peak_plays,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM (SELECT moment, count(*) AS running FROM instants JOIN plays ON ts <= moment AND moment < ends GROUP BY moment)
GROUP BY ALL
