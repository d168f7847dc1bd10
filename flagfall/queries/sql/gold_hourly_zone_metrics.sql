WITH hours AS (
    SELECT service_type, pickup_year, pickup_month, pickup_date, pickup_hour, COLUMNS('^pu_'),
        count(*) AS trip_count,
        sum(total_amount) AS total_amount_sum,
        quantile_disc(total_amount, 0.5) AS median_total_amount,
        avg(COLUMNS('^(total_amount|trip_distance)$')) AS "avg_\1",
        avg(trip_duration_minutes) FILTER (is_valid_duration) AS avg_trip_duration_minutes,
        avg(avg_speed_mph) AS avg_speed_mph,
        count(*) FILTER (NOT is_valid_trip) AS invalid_trip_rows,
        count(*) FILTER (is_zero_tip) AS zero_tip_rows,
        count(*) FILTER (has_implausible_fare) AS implausible_fare_rows
    FROM fact
    GROUP BY ALL
)
SELECT COLUMNS(lambda name: name NOT LIKE '%_rows'),
    (200000 * COLUMNS('(.*)_rows') + trip_count) // (2 * trip_count) / 100000 AS "\1_rate"
FROM hours
