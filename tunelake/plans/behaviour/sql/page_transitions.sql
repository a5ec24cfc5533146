SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability,
       avg(seconds) AS mean_seconds
FROM (
    SELECT page AS from_page, lead(page) OVER path AS to_page, (epoch_us(lead(ts) OVER path) - epoch_us(ts)) / 1e6 AS seconds
    FROM (SELECT DISTINCT session_id, ts, item_in_session, page FROM page_view_events)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW path AS (PARTITION BY session_id ORDER BY ts, item_in_session, page)
)
GROUP BY from_page, to_page
