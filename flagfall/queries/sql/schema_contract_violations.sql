WITH declared AS (
    SELECT 'yellow' AS service, column_name, column_type FROM (DESCRIBE yellow_trips)
    UNION ALL
    SELECT 'green', column_name, column_type FROM (DESCRIBE green_trips)
),
expected AS (
    SELECT lake_root, service, dataset_month, column_name,
        replace(lower(column_type), 'varchar', 'string') AS expected_dtype
    FROM files JOIN declared USING (service)
    WHERE column_name NOT IN ('source_year', 'source_month')
)
SELECT lake_root, service, dataset_month, column_name,
    CASE WHEN dtype IS NULL THEN 'missing' WHEN expected_dtype IS NULL THEN 'extra' ELSE 'mistyped' END AS violation,
    expected_dtype, dtype AS actual_dtype
FROM expected FULL JOIN file_types USING (lake_root, service, dataset_month, column_name)
WHERE service IN ('yellow', 'green') AND expected_dtype IS DISTINCT FROM dtype
