SELECT service_type, dataset_month,
    date_diff('month', source_start, (SELECT max(source_start) FROM trips)) >= 12 AS is_expired,
    count(*) AS silver_rows,
    count(*) FILTER (date_diff('month', source_start, (SELECT max(source_start) FROM trips)) < 12) AS gold_rows
FROM trips
GROUP BY service_type, dataset_month, source_start
