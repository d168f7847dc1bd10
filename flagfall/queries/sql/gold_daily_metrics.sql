WITH days AS (
    SELECT service_type, pickup_year, pickup_month, pickup_date, season_name,
        count(*) AS trip_count,
        count(*) FILTER (is_valid_trip) AS valid_trip_count,
        count(*) FILTER (is_weekend) AS weekend_trip_count,
        count(*) FILTER (is_peak_commute) AS peak_commute_trip_count,
        count(*) FILTER (is_airport_trip) AS airport_trip_count,
        count(*) FILTER (is_inter_borough_trip) AS inter_borough_trip_count,
        count(*) FILTER (is_intra_borough_trip) AS intra_borough_trip_count,
        count(*) FILTER (has_unmapped_zone) AS unmapped_zone_trip_count,
        sum(total_amount) AS total_amount_sum,
        sum(dq_warning_count)::BIGINT AS dq_warning_count_sum,
        avg(COLUMNS('^(total_amount|trip_distance|tip_pct)$')) AS "avg_\1",
        avg(trip_duration_minutes) FILTER (is_valid_duration) AS avg_trip_duration_minutes,
        avg(avg_speed_mph) AS avg_speed_mph,
        quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.5) AS "median_\1",
        quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.9) AS "p90_\1",
        quantile_disc(COLUMNS('^(total_amount|trip_distance|trip_duration_minutes)$'), 0.95) AS "p95_\1",
        trip_count - valid_trip_count AS invalid_trip_rows,
        sum(COLUMNS('^(?:is|has)_(zero_.*|implausible_fare|airport_trip|.*_borough_trip|unmapped_zone)$')::INT)
            AS "\1_rows"
    FROM fact
    GROUP BY service_type, pickup_year, pickup_month, pickup_date, season_name
)
SELECT COLUMNS(lambda name: name NOT LIKE '%_rows'),
    (200000 * COLUMNS('(.*)_rows') + trip_count) // (2 * trip_count) / 100000 AS "\1_rate"
FROM days
