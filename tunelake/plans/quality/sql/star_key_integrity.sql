-- uses: fact_streams
WITH held AS (
    SELECT dimension, key, count(*) AS entries
    FROM (
        SELECT 'dim_datetime' AS dimension, date_key AS key FROM dim_datetime
        UNION ALL SELECT 'dim_users', user_key FROM dim_users WHERE row_activation_date < row_expiration_date
        UNION ALL SELECT 'dim_locations', location_key FROM dim_locations
        UNION ALL SELECT 'dim_artists', artist_key FROM dim_artists
        UNION ALL SELECT 'dim_songs', song_id FROM dim_songs
    )
    GROUP BY ALL
), used AS (
    SELECT dimension, key, count(*) AS facts
    FROM (
        SELECT unnest(['dim_datetime', 'dim_users', 'dim_locations', 'dim_artists', 'dim_songs']) AS dimension,
               unnest([date_key, user_key, location_key, artist_key, song_key]) AS key
        FROM fact_streams
    )
    WHERE key IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, count(entries) AS keys, count(*) FILTER (entries > 1) AS repeated_keys,
       count(entries) FILTER (facts IS NULL) AS unused_keys,
       coalesce(sum(facts) FILTER (entries > 1), 0)::BIGINT AS multiplied_facts,
       coalesce(sum(facts) FILTER (entries IS NULL), 0)::BIGINT AS orphan_facts
FROM (SELECT unnest(['dim_datetime', 'dim_users', 'dim_locations', 'dim_artists', 'dim_songs']) AS dimension)
LEFT JOIN (FROM held FULL JOIN used USING (dimension, key)) USING (dimension)
GROUP BY ALL
