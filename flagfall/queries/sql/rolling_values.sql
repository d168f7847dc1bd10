-- The sorted values that each three-month percentile is drawn from.
SELECT m.service_type, m.dataset_month, m.measure_name, list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted_values
FROM (
    SELECT DISTINCT service_type, dataset_month, source_start, unnest(['total_amount', 'trip_distance']) AS measure_name
    FROM trips
) m
LEFT JOIN measure_values x
    ON x.service_type = m.service_type AND x.measure_name = m.measure_name
    AND date_diff('month', x.source_start, m.source_start) BETWEEN 0 AND 2
GROUP BY ALL
