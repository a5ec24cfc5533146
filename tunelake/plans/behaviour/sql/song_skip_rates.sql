-- uses: cleaned_plays
WITH plays AS (
    FROM (SELECT DISTINCT session_id, ts, artist, song, duration FROM cleaned_plays WHERE isfinite(duration) AND duration > 0)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT p.artist, p.song, count(*) AS plays,
       count(*) FILTER ((epoch_us(later.ts) - epoch_us(p.ts)) / 1e6 < p.duration / 2) AS skips,
       skips / count(*) AS skip_rate
FROM plays p ASOF JOIN listen_events later ON p.session_id = later.session_id AND p.ts < later.ts
GROUP BY p.artist, p.song
