-- Within a run, a play's number in its chain and its number among the plays of its level rise together.
WITH plays AS (
    SELECT DISTINCT {user_id: user_id, first_name: first_name, last_name: last_name, gender: gender} AS chain,
           level, registration, ts
    FROM listen_events
    WHERE ts IS NOT NULL AND level IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY chain ORDER BY ts, level, registration NULLS LAST) AS place,
           place - row_number() OVER (PARTITION BY chain, level ORDER BY ts, registration NULLS LAST) AS run
    FROM plays
), firsts AS (
    SELECT chain, level, run, registration, min(place) AS place, min(ts)::DATE AS since FROM numbered GROUP BY ALL
)
SELECT md5(concat_ws('-', coalesce(chain.user_id::VARCHAR, '_dbt_utils_surrogate_key_null_'), since, level)) AS user_key,
       chain.*, level, registration, since AS row_activation_date,
       coalesce(lead(since) OVER (PARTITION BY chain ORDER BY place), DATE '9999-12-31') AS row_expiration_date,
       ((level, run) = arg_max((level, run), place) OVER (PARTITION BY chain))::INTEGER AS current_row
FROM firsts
