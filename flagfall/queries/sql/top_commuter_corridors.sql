SELECT trip_month,
    least(pu_location_id, do_location_id) AS location_a, greatest(pu_location_id, do_location_id) AS location_b,
    count(*) AS trip_count,
    count(*) FILTER (pickup_hour < 12 AND pu_location_id < do_location_id) AS morning_a_to_b,
    count(*) FILTER (pickup_hour < 12 AND pu_location_id > do_location_id) AS morning_b_to_a,
    count(*) FILTER (pickup_hour > 12 AND pu_location_id < do_location_id) AS evening_a_to_b,
    count(*) FILTER (pickup_hour > 12 AND pu_location_id > do_location_id) AS evening_b_to_a,
    row_number() OVER (PARTITION BY trip_month ORDER BY trip_count DESC, location_a, location_b)::INT AS corridor_rank
FROM fact
WHERE is_valid_trip AND is_peak_commute AND pu_location_id <> do_location_id
GROUP BY trip_month, location_a, location_b
QUALIFY corridor_rank <= 10
