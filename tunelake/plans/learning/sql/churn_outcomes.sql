-- The users known two weeks before the last view, and whether they stayed away afterwards.
SELECT user_id, max(ts) FILTER (ts <= cutoff) AS last_seen,
       count(DISTINCT session_id) FILTER (ts <= cutoff) AS sessions, bool_and(ts <= cutoff) AS churned
FROM (
    SELECT *, max(ts) OVER () - INTERVAL 14 DAY AS cutoff
    FROM page_view_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
GROUP BY user_id
HAVING last_seen IS NOT NULL
