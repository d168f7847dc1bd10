WITH figures AS (
    SELECT service_type, is_weekend, coalesce(weather_condition, 'unknown') AS weather_condition,
        count(*) AS trip_count, count(DISTINCT pickup_date) AS day_count,
        count(*) / count(DISTINCT pickup_date) AS trips_per_day, avg(total_amount) AS avg_total_amount,
        sum(trip_distance) / nullif(sum(secs) / 3600, 0) AS speed_mph
    FROM valid_trips LEFT JOIN weather ON weather_date = pickup_date
    WHERE trip_month = dataset_month
    GROUP BY ALL
)
SELECT f.*, f.trips_per_day / dry.trips_per_day AS demand_ratio,
    f.avg_total_amount / nullif(dry.avg_total_amount, 0) AS amount_ratio
FROM figures f LEFT JOIN (FROM figures WHERE weather_condition = 'dry') dry USING (service_type, is_weekend)
