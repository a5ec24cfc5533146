-- uses: typed_messages
-- Every artist and song name with its repair. Escapes by Unicode name count as undecodable here.
WITH names AS (
    SELECT unnest([artist, song]) AS original FROM listen_events
    UNION SELECT unnest([artist, song]) FROM page_view_events
    UNION SELECT unnest([artist, song]) FROM typed_messages
), coded AS (
    SELECT original, [
        CASE
            WHEN token[1] <> '\' THEN unicode(token)
            WHEN regexp_full_match(token, '\\[xuU].+') THEN try_cast('0x' || token[3:] AS BIGINT)
            WHEN regexp_full_match(token, '\\[0-7]+')
                THEN list_reduce([unicode(digit) - 48 FOR digit IN string_split(token[2:], '')], lambda a, b: a * 8 + b)
            WHEN regexp_full_match(token, '\\[abtnvfr]') THEN 6 + strpos('abtnvfr', token[2])
            WHEN regexp_full_match(token, '\\[xuUN]') THEN 256
            ELSE unicode(token[-1])
        END
        FOR token IN regexp_extract_all(
            original,
            '(?s)\\(?:x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8}|[0-7]{1,3}|[abtnvfrxuUN\\''"\n])|.'
        ) IF token <> '\' || chr(10)
    ] AS codes
    FROM names
    WHERE original IS NOT NULL
)
SELECT original, coalesce(
    CASE WHEN list_max(codes) < 256 AND (length(original) - length(rtrim(original, '\'))) % 2 = 0
        THEN try(decode(unhex(list_aggregate([printf('%02x', code % 256) FOR code IN codes], 'string_agg', ''))))
    END, original) AS repaired
FROM coded
