SELECT service_type, pickup_date, count(*) FILTER (dataset_month <> '2019-03') AS trips_before,
    count(*) AS fact_rows, count(quarantine_reason) AS quarantine_rows,
    count(*) AS daily_trip_count, sum(total_amount) AS total_amount_sum,
    count(DISTINCT (pickup_hour, pu_location_id)) AS hourly_rows, count(*) AS hourly_trip_count
FROM fact
GROUP BY ALL
