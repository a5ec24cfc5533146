-- uses: wide_streams
SELECT state, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT city) AS cities,
       count(*) / sum(count(*)) OVER () AS play_share, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM wide_streams
GROUP BY state
