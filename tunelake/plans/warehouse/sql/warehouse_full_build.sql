-- uses: wide_streams
SELECT schema_name, model, count(cells) AS row_count, count(*) FILTER (list_count(cells) = len(cells)) AS complete_rows,
       count(DISTINCT id) AS distinct_keys
FROM (VALUES
    ('DIM', 'dim_datetime'), ('DIM', 'dim_artists'), ('DIM', 'dim_songs'), ('DIM', 'dim_locations'),
    ('DIM', 'dim_users'), ('ANALYTICS', 'fact_streams'), ('ANALYTICS', 'wide_streams')
) models(schema_name, model)
LEFT JOIN (
    SELECT 'dim_datetime' AS model, date_key AS id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM dim_datetime
    UNION ALL SELECT 'dim_artists', artist_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_artists
    UNION ALL SELECT 'dim_songs', song_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_songs
    UNION ALL SELECT 'dim_locations', location_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_locations
    UNION ALL SELECT 'dim_users', user_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_users
    UNION ALL SELECT 'fact_streams', user_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_streams
    UNION ALL SELECT 'wide_streams', user_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM wide_streams
) USING (model)
GROUP BY ALL
