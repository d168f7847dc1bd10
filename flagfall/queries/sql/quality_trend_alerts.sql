WITH counted AS (
    SELECT service_type, dataset_month, count(*) AS n, count(*) FILTER (NOT is_valid_trip) AS bad
    FROM trips GROUP BY ALL
),
loads AS (
    SELECT service_type, dataset_month, coalesce(n, 0) AS n, coalesce(bad, 0) AS bad
    FROM counted
    FULL JOIN (
        SELECT DISTINCT service AS service_type, printf('%04d-%02d', source_year, source_month) AS dataset_month
        FROM source_files
    ) USING (service_type, dataset_month)
    JOIN (SELECT service_type, min(dataset_month) AS first_month FROM counted GROUP BY ALL) USING (service_type)
    WHERE dataset_month >= first_month
)
SELECT service_type, dataset_month, n AS row_count, bad / nullif(n, 0) AS invalid_rate,
    avg(n) OVER earlier AS baseline_rows,
    sum(bad) OVER earlier / nullif(sum(n) OVER earlier, 0) AS baseline_invalid_rate,
    (n < baseline_rows / 2) IS TRUE AS volume_alert,
    (bad * sum(n) OVER earlier > 2 * n * sum(bad) OVER earlier) IS TRUE AS invalid_alert
FROM loads
WINDOW earlier AS (PARTITION BY service_type ORDER BY dataset_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
