-- uses: cleaned_plays
SELECT artist, song, count(*) AS plays, sum(count(*)) OVER ()::BIGINT AS total_plays
FROM cleaned_plays
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
