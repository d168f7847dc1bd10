SELECT service, printf('%04d-%02d', s.source_year, s.source_month) AS dataset_month,
    work_rank, reprocess_reason, start_stage,
    count(edition) AS row_count, count(*) FILTER (is_valid_trip) AS valid_trip_count,
    sum(total_amount) AS total_amount_sum
FROM stale s
LEFT JOIN present_editions t
    ON t.service_type = s.service AND t.source_year = s.source_year AND t.source_month = s.source_month
WHERE lake_root = '/lake/prod'
GROUP BY ALL
