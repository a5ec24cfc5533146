WITH plays AS (
    SELECT user_id, ts, level FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
), standing AS (
    SELECT event_date, user_id, max({ts: ts, level: level}).level AS today,
           (max({ts: ts, level: level}) FILTER (ts::DATE < event_date)).level AS yesterday
    FROM (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS event_date FROM plays)
    JOIN plays ON ts::DATE <= event_date
    GROUP BY event_date, user_id
)
SELECT event_date, count(*) FILTER (today = 'free') AS free_users, count(*) FILTER (today = 'paid') AS paid_users,
       count(*) FILTER (yesterday IS NULL) AS new_users,
       count(*) FILTER (yesterday = 'free' AND today = 'paid') AS upgrades,
       count(*) FILTER (yesterday = 'paid' AND today = 'free') AS downgrades
FROM standing
GROUP BY ALL
