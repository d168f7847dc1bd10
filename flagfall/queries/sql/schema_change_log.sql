WITH steps AS (
    SELECT lake_root, service, dataset_month, column_name, lag(dataset_month) OVER in_order AS previous_month,
        lag(dtype) OVER in_order AS old_dtype, dtype AS new_dtype
    FROM type_grid
    WINDOW in_order AS (PARTITION BY lake_root, service, column_name ORDER BY dataset_month)
)
SELECT *,
    CASE WHEN old_dtype IS NULL THEN 'added' WHEN new_dtype IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
    change_kind = 'removed'
        OR (change_kind = 'retyped' AND NOT list_has_all(['int', 'bigint', 'double'], [old_dtype, new_dtype]))
            AS is_breaking
FROM steps
WHERE previous_month IS NOT NULL AND old_dtype IS DISTINCT FROM new_dtype
