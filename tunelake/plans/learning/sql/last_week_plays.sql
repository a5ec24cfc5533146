-- uses: state_hour_plays
-- The true plays in each of the last 168 hours, for every state that had plays before them.
SELECT state_code, event_hour, coalesce(plays, 0) AS plays
FROM (
    SELECT state_code, unnest(generate_series(last_hour - INTERVAL 167 HOUR, last_hour, INTERVAL 1 HOUR)) AS event_hour
    FROM (SELECT *, max(event_hour) OVER () AS last_hour FROM state_hour_plays)
    WHERE event_hour <= last_hour - INTERVAL 168 HOUR
    GROUP BY state_code, last_hour
)
LEFT JOIN state_hour_plays USING (state_code, event_hour)
