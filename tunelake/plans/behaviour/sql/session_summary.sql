-- uses: all_events
WITH sessions AS (
    SELECT session_id, first(user_id ORDER BY ts, user_id) FILTER (user_id IS NOT NULL) AS user_id,
           min(ts) AS started_at, max(ts) AS ended_at,
           count(DISTINCT (item_in_session, ts)) FILTER (topic = 'listen_events') AS plays,
           count(DISTINCT (item_in_session, ts)) FILTER (topic = 'page_view_events') AS page_views
    FROM all_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY session_id
), failures AS (
    SELECT session_id, count(DISTINCT (item_in_session, ts)) AS failed
    FROM auth_events
    WHERE ts IS NOT NULL AND NOT success
    GROUP BY session_id
), pages AS (
    SELECT session_id, list(page ORDER BY ts, item_in_session NULLS LAST, page) AS path
    FROM page_view_events
    WHERE ts IS NOT NULL AND page IS NOT NULL
    GROUP BY session_id
)
SELECT sessions.*, coalesce(failed, 0) AS failed_logins, path[1] AS entry_page, path[-1] AS exit_page
FROM sessions LEFT JOIN failures USING (session_id) LEFT JOIN pages USING (session_id)
