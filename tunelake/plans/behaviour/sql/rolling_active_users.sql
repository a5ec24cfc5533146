-- uses: all_events
WITH active AS (SELECT DISTINCT user_id, ts::DATE AS seen FROM all_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS event_date FROM active)
LEFT JOIN active ON seen BETWEEN event_date - 27 AND event_date
GROUP BY event_date
