SELECT service_type, season_name, is_weekend, pickup_hour, count(*) AS trip_count,
    count(DISTINCT pickup_date) AS active_days, trip_count / active_days AS trips_per_active_day,
    avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance
FROM valid_trips
WHERE trip_month = dataset_month
GROUP BY service_type, CUBE (season_name, is_weekend, pickup_hour)
