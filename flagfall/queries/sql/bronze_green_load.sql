SELECT *, printf('%04d-%02d', source_year, source_month) AS dataset_month FROM green_trips
