SELECT login.session_id, login.ts AS auth_ts, min(play.ts) AS first_play_ts,
       (epoch_us(min(play.ts)) - epoch_us(login.ts)) / 1e6 AS wait_seconds, count(play.ts) AS plays
FROM (SELECT DISTINCT session_id, ts FROM auth_events WHERE success AND session_id IS NOT NULL AND ts IS NOT NULL) login
LEFT JOIN (SELECT DISTINCT session_id, item_in_session, ts FROM listen_events) play
    ON play.session_id = login.session_id AND play.ts BETWEEN login.ts AND login.ts + INTERVAL 10 MINUTE
GROUP BY login.session_id, login.ts
