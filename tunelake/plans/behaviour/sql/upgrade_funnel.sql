WITH one AS (
    SELECT session_id, ts FROM page_view_events WHERE page = 'NextSong' AND level = 'free' AND ts IS NOT NULL
), two AS (
    SELECT session_id, ts FROM page_view_events v
    WHERE page = 'Upgrade' AND EXISTS (FROM one WHERE session_id = v.session_id AND ts < v.ts)
), three AS (
    SELECT session_id, ts FROM page_view_events v
    WHERE page = 'Submit Upgrade' AND EXISTS (FROM two WHERE session_id = v.session_id AND ts < v.ts)
), four AS (
    SELECT session_id, ts FROM page_view_events v
    WHERE page = 'NextSong' AND level = 'paid' AND EXISTS (FROM three WHERE session_id = v.session_id AND ts < v.ts)
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS conversion
FROM (
    SELECT 1 AS step_no, 'free_play' AS step, count(DISTINCT session_id) AS sessions FROM one
    UNION ALL SELECT 2, 'upgrade_page', count(DISTINCT session_id) FROM two
    UNION ALL SELECT 3, 'submit', count(DISTINCT session_id) FROM three
    UNION ALL SELECT 4, 'paid_play', count(DISTINCT session_id) FROM four
)
