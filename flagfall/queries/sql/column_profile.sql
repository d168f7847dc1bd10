WITH declared AS (
    SELECT 'yellow' AS service_type, column_name, column_type FROM (DESCRIBE yellow_trips)
    UNION ALL
    SELECT 'green', column_name, column_type FROM (DESCRIBE green_trips)
)
SELECT service_type, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
        AS dtype,
    if(count(row_id) = 0, 0, 100 * (count(row_id) - count(v)) / count(row_id)) AS null_pct,
    count(DISTINCT if(v = '-0.0' AND column_type = 'DOUBLE', '0.0', v)) AS n_unique
FROM declared
LEFT JOIN (FROM source_cells WHERE edition = 'first') USING (service_type, column_name)
WHERE column_name NOT IN ('source_year', 'source_month')
GROUP BY ALL
