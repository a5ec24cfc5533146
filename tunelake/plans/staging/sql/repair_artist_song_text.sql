-- uses: decoded_names
SELECT field, original, repaired, repaired <> original AS changed, count(*) AS occurrences
FROM (SELECT artist, song FROM listen_events UNION ALL SELECT artist, song FROM page_view_events)
     UNPIVOT (original FOR field IN (artist, song))
JOIN decoded_names USING (original)
GROUP BY ALL
