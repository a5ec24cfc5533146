-- uses: cleaned_plays
SELECT date_trunc('hour', ts) AS event_hour, artist AS artist_name, count(*) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, max(ts) AS last_played
FROM cleaned_plays
WHERE ts IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
