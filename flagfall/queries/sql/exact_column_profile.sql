SELECT service_type, coalesce(dataset_month, 'all') AS dataset, column_name,
    count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS exact_unique
FROM (SELECT *, printf('%04d-%02d', source_year::INT, source_month::INT) AS dataset_month FROM source_cells)
WHERE edition = 'first'
GROUP BY service_type, column_name, ROLLUP (dataset_month)
