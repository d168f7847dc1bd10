SELECT service_type, dataset_month, coalesce(f.quarantine_reason, 'none') AS quarantine_reason, count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY service_type, dataset_month) AS month_share,
    sum(total_amount) AS total_amount_sum
FROM fact f
GROUP BY service_type, dataset_month, f.quarantine_reason
