-- uses: all_events
SELECT topic, processed_time AS stalled_at,
       lead(processed_time) OVER (PARTITION BY topic ORDER BY processed_time) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(processed_time) OVER ())) - epoch_us(processed_time)) / 1e6 AS seconds
FROM all_events
QUALIFY seconds > 900
