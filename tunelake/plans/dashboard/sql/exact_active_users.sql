SELECT level, grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, ts)::DATE END AS period_start,
       count(*) AS page_views, count(DISTINCT user_id) AS users
FROM (SELECT unnest(['day', 'week', 'month', 'all']) AS grain, level, ts, user_id FROM page_view_events)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
