-- uses: cleaned_plays
SELECT artist AS artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM cleaned_plays
WHERE artist IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
