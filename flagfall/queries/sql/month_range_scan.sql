SELECT printf('%04d-%02d', source_year, source_month) AS dataset, * EXCLUDE (source_year, source_month)
FROM (FROM yellow_archive UNION ALL FROM yellow_trips)
WHERE source_year BETWEEN 2013 AND 2023
