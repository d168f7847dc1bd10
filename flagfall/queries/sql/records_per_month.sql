SELECT service, dataset, "year", "month", records AS total_records FROM datasets
