SELECT lake_root, service, column_name,
    count(dtype)::INT AS present_count, (count(*) - count(dtype))::INT AS missing_count,
    min(dataset_month) FILTER (dtype IS NOT NULL) AS first_month,
    max(dataset_month) FILTER (dtype IS NOT NULL) AS last_month,
    coalesce(string_agg(dataset_month, ',' ORDER BY dataset_month) FILTER (dtype IS NULL), '') AS missing_months
FROM type_grid
GROUP BY ALL
