-- uses: dim_users
WITH wrong AS (
    SELECT user_id, count(*) AS plays
    FROM listen_events p
    WHERE EXISTS (
        FROM dim_users u
        WHERE u.user_id = p.user_id AND u.level <> p.level
          AND p.ts::DATE BETWEEN u.row_activation_date AND u.row_expiration_date - 1
    )
    GROUP BY user_id
)
SELECT user_id, count(*) AS history_rows, count(DISTINCT (first_name, last_name, gender)) AS chains,
       count(*) FILTER (current_row = 1) AS current_rows,
       count(*) FILTER (row_activation_date = row_expiration_date) AS empty_rows,
       count(*) - count(DISTINCT user_key) AS repeated_keys, coalesce(max(wrong.plays), 0) AS misattributed_plays
FROM dim_users LEFT JOIN wrong USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING chains > 1 OR current_rows > 1 OR empty_rows > 0 OR repeated_keys > 0 OR misattributed_plays > 0
