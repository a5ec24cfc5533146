-- uses: cleaned_plays
WITH charted AS (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), ts + INTERVAL 2 HOUR, INTERVAL 15 MINUTE)) AS chart_time
    FROM (SELECT DISTINCT session_id, ts, artist, song FROM cleaned_plays)
    WHERE COLUMNS(*) IS NOT NULL
), counted AS (
    SELECT chart_time, artist, song, count(*) FILTER (ts >= chart_time - INTERVAL 1 HOUR) AS plays,
           count(*) - plays AS previous_plays, plays - previous_plays AS gain
    FROM charted
    WHERE ts < chart_time
    GROUP BY chart_time, artist, song
)
SELECT chart_time, row_number() OVER (PARTITION BY chart_time ORDER BY gain DESC, artist, song)::INTEGER AS rank,
       artist, song, plays, previous_plays, gain
FROM counted
WHERE gain > 0
QUALIFY rank <= 5
