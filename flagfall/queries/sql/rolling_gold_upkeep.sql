SELECT service_type, pickup_date, count(*) AS trip_count, count(*) FILTER (is_valid_trip) AS valid_trip_count,
    sum(total_amount) AS total_amount_sum, count(*) AS hourly_trip_count,
    count(*) FILTER (source_start >= horizon) AS fact_rows
FROM (SELECT *, max(source_start) OVER () - INTERVAL 11 MONTH AS horizon FROM trips)
WHERE pickup_date IS NULL OR pickup_date >= horizon
GROUP BY ALL
