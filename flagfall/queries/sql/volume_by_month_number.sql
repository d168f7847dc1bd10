SELECT service, "month", count(*) AS datasets_count,
    avg(records) AS avg_records, min(records) AS min_records, max(records) AS max_records
FROM datasets
GROUP BY ALL
