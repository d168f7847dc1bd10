SELECT service_type, pu_location_id, do_location_id, pickup_hour, count(*) AS approx_trip_count,
    (sum(approx_trip_count) OVER (PARTITION BY service_type))::BIGINT AS service_trip_count
FROM trips
WHERE pickup_ts IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY service_type, pu_location_id, do_location_id, pickup_hour
QUALIFY approx_trip_count >= 0.0002 * service_trip_count
