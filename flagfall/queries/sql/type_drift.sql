SELECT lake_root, service, column_name, count(DISTINCT dtype)::INT AS type_count,
    string_agg(DISTINCT dtype, ',' ORDER BY dtype) AS dtypes,
    first_dtype, arg_max(dtype, dataset_month) AS last_dtype,
    min(dataset_month) FILTER (dtype <> first_dtype) AS first_drift_month
FROM (
    SELECT *, arg_min(dtype, dataset_month) OVER (PARTITION BY lake_root, service, column_name) AS first_dtype
    FROM file_types
)
GROUP BY ALL
HAVING type_count > 1
