-- uses: wide_streams
SELECT gender, level, isodow("timestamp") >= 6 AS weekend, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / count(DISTINCT user_id) AS plays_per_listener
FROM wide_streams
GROUP BY ALL
