-- What each day of the staging tables holds, however it is cut into files.
SELECT table_name, year, month, day,
       [year, month, day] IS DISTINCT FROM [year(latest), month(latest), day(latest)] AS closed,
       count(*) AS row_count, count(DISTINCT session_id) AS sessions,
       min(processed_time) AS first_processed, max(processed_time) AS last_processed
FROM (
    SELECT *, max(processed_time) OVER (PARTITION BY table_name) AS latest
    FROM (
        SELECT 'listen_events' AS table_name, * FROM listen_events
        UNION ALL BY NAME SELECT 'page_view_events' AS table_name, * FROM page_view_events
        UNION ALL BY NAME SELECT 'auth_events' AS table_name, * FROM auth_events
    )
)
GROUP BY ALL
