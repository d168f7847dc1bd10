WITH signed AS (
    SELECT lake_root, service, dataset_month,
        coalesce(string_agg(column_name || ':' || dtype, ',' ORDER BY column_name), '') AS signature,
        count(column_name)::INT AS column_count
    FROM files LEFT JOIN file_types USING (lake_root, service, dataset_month)
    GROUP BY ALL
),
versions AS (
    SELECT lake_root, service, signature,
        row_number() OVER (PARTITION BY lake_root, service ORDER BY min(dataset_month))::INT AS schema_version,
        count(*)::INT AS file_count
    FROM signed GROUP BY lake_root, service, signature
)
SELECT * FROM signed JOIN versions USING (lake_root, service, signature)
