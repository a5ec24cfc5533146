-- uses: wide_streams
SELECT date_hour, count(user_key) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT unnest(generate_series(min(date_hour), max(date_hour), INTERVAL 1 HOUR)) AS date_hour FROM wide_streams)
LEFT JOIN wide_streams USING (date_hour)
GROUP BY ALL
