-- How often each level and page is followed by each other; the next one is null at a session's end.
SELECT level, page, next_level, next_page, count(*) AS moves
FROM (
    SELECT level, page, lead(level) OVER path AS next_level, lead(page) OVER path AS next_page
    FROM (SELECT DISTINCT session_id, ts, item_in_session, level, page FROM page_view_events)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW path AS (PARTITION BY session_id ORDER BY ts, item_in_session, level, page)
)
GROUP BY ALL
