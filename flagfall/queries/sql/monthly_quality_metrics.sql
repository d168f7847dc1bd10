WITH months AS (
    SELECT service_type, source_year AS metric_year, source_month AS metric_month, dataset_month,
        count(*) AS row_count,
        count(*) - count(pickup_ts) AS null_pickup_ts_rows,
        count(*) - count(COLUMNS('^(.._location)_id$')) AS "null_\1_rows",
        sum((NOT COLUMNS('^is_valid_(duration|distance|total_amount)$'))::INT) AS "invalid_\1_rows",
        sum(COLUMNS('^is_(outlier_.*|zero_.*)$')::INT) AS "\1_rows",
        count(*) FILTER (fare_amount < 0 OR total_amount < 0) AS negative_amount_rows
    FROM fact
    GROUP BY ALL
)
SELECT COLUMNS(lambda name: name NOT LIKE '%_rows'),
    (200000 * COLUMNS('(.*)_rows') + row_count) // (2 * row_count) / 100000 AS "\1_rate"
FROM months
