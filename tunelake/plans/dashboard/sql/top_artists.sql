-- uses: wide_streams
SELECT period, row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, artist_name)::INTEGER AS rank,
       artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT unnest([strftime("timestamp", '%Y-%m'), 'all']) AS period, artist_name, user_id FROM wide_streams)
GROUP BY period, artist_name
QUALIFY rank <= 10
