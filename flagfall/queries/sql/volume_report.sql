SELECT service, count(dataset)::INT AS datasets_count, coalesce(sum(records), 0)::BIGINT AS total_records,
    coalesce(avg(records), 0) AS avg_records_per_month,
    coalesce(min(records), 0) AS min_records_month, coalesce(max(records), 0) AS max_records_month,
    coalesce(avg(null_pct), 0) AS avg_null_pct
FROM (VALUES ('yellow'), ('green')) services(service)
LEFT JOIN dataset_nulls USING (service)
GROUP BY service
