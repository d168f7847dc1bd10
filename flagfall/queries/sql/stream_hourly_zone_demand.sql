SELECT service_type, date_trunc('hour', pickup_ts) AS hour_start, pu_location_id,
    count(*) AS trip_count, sum(total_amount) AS total_amount_sum
FROM trips
WHERE trip_month = dataset_month
GROUP BY ALL
