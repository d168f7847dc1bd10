WITH days AS (
    SELECT unnest(generate_series(newest - INTERVAL 2 MONTH, last_day(newest), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT max(source_start) AS newest FROM trips)
),
spans AS (
    SELECT c.service_type, d, d - pickup_date AS age, is_valid_trip, fare_amount
    FROM (SELECT d, unnest(['yellow', 'green']) AS service_type FROM days) c
    LEFT JOIN trips t ON t.service_type = c.service_type AND pickup_date BETWEEN d - 27 AND d
)
SELECT service_type, d AS pickup_date, count(*) FILTER (age = 0) AS trip_count,
    count(*) FILTER (age < 7) / 7 AS avg_trips_7d, count(age) / 28 AS avg_trips_28d,
    avg(fare_amount) FILTER (age < 7 AND is_valid_trip) AS avg_fare_7d,
    avg((NOT is_valid_trip)::INT) FILTER (age < 7) AS invalid_rate_7d
FROM spans
GROUP BY ALL
