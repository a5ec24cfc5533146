-- uses: wide_streams
SELECT day_of_week, hour, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS day_share,
       rank() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC)::INTEGER AS rank
FROM wide_streams
GROUP BY day_of_week, hour
