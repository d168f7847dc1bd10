WITH patterns AS (
    SELECT service_type, printf('%04d-%02d', source_year::INT, source_month::INT) AS dataset_month, row_id,
        max(v) FILTER (column_name = 'pulocationid')::BIGINT AS location_id,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (v IS NULL), '') AS missing_columns
    FROM source_cells WHERE edition = 'first' GROUP BY ALL
)
SELECT service_type, dataset_month, borough AS pu_borough, missing_columns, count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY service_type, dataset_month) AS month_share
FROM patterns LEFT JOIN zones USING (location_id)
GROUP BY service_type, dataset_month, borough, missing_columns
