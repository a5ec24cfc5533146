SELECT user_id, level, state, city, min(ts) OVER own AS first_seen, ts AS last_seen,
       max(ts) FILTER (level = 'paid') OVER own AS last_paid_at
FROM page_view_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (own ORDER BY ts DESC, level DESC, state DESC NULLS LAST, city DESC NULLS LAST) = 1
