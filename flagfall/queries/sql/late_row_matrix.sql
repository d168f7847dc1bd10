SELECT service_type, dataset_month, date_diff('month', source_start, pickup_date)::INT AS month_offset,
    count(*) AS row_count, count(DISTINCT pickup_date)::INT AS pickup_days,
    row_count / sum(row_count) OVER (PARTITION BY service_type, dataset_month) AS file_share
FROM trips
GROUP BY service_type, dataset_month, month_offset
