-- uses: wide_streams
SELECT level, listeners, listeners / sum(listeners) OVER () AS listener_share,
       plays, plays / sum(plays) OVER () AS play_share
FROM (SELECT level, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM wide_streams GROUP BY ALL)
