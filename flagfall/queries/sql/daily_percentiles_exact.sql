SELECT service_type, pickup_date, count(*) AS trip_count,
    quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.5) AS "median_\1",
    quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.9) AS "p90_\1",
    quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.95) AS "p95_\1"
FROM trips
GROUP BY ALL
