WITH views AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT user_id, session_id, item_in_session, ts, page FROM page_view_events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, started_at, max(ts) AS ended_at, count(*) AS page_views, count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS started_at FROM views)
GROUP BY ALL
