-- uses: wide_streams
SELECT panel, label, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT unnest(['hourly', 'state', 'tier', 'top_artists']) AS panel,
           unnest([date_key, state, level, artist_name]) AS label, user_id
    FROM wide_streams
)
GROUP BY panel, label
QUALIFY row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label) <= 10 OR panel <> 'top_artists'
