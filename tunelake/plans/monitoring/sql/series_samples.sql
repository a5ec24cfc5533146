-- One finite sample per series and instant, with the series' labels as text and as a map.
SELECT metric, array_to_string([pair.name || '=' || pair.value FOR pair IN pairs], ',') AS label_text,
       map_from_entries(pairs) AS label, ts, max(value) AS value
FROM (
    SELECT *, list_sort([pair FOR pair IN labels IF pair.name IS NOT NULL AND pair.value IS NOT NULL]) AS pairs
    FROM metric_samples
    WHERE isfinite(value)
)
GROUP BY metric, pairs, ts
