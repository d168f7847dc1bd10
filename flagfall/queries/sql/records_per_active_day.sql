SELECT service, dataset, "year", "month", dated_records AS total_records, active_days,
    if(active_days = 0, 0, dated_records / active_days) AS avg_records_per_day
FROM datasets
