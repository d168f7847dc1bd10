SELECT service_type, trip_month, count(*) AS trip_count,
    count(*) FILTER (pu_is_airport_zone) AS airport_pickups, count(*) FILTER (do_is_airport_zone) AS airport_dropoffs,
    count(*) FILTER (is_airport_trip) AS airport_trip_count, avg(is_airport_trip::INT) AS trip_share,
    sum(if(is_airport_trip, total_amount, 0)) / nullif(sum(total_amount), 0) AS revenue_share
FROM fact
WHERE is_valid_trip
GROUP BY ALL
