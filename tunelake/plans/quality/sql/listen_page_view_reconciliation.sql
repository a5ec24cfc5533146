SELECT ts::DATE AS event_date, count(*) FILTER (heard AND viewed) AS matched,
       count(*) FILTER (viewed IS NULL) AS listen_only, count(*) FILTER (heard IS NULL) AS page_view_only,
       "matched" / count(*) AS match_rate
FROM (SELECT DISTINCT session_id, item_in_session, ts, true AS heard FROM listen_events)
FULL JOIN (SELECT DISTINCT session_id, item_in_session, ts, true AS viewed FROM page_view_events WHERE page = 'NextSong')
    USING (session_id, item_in_session, ts)
WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL AND ts IS NOT NULL
GROUP BY event_date
