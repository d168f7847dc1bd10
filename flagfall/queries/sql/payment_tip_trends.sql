SELECT service_type, trip_month, payment_type, count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY service_type, trip_month) AS trip_share,
    avg(tip_amount / fare_amount) FILTER (fare_amount > 0) AS avg_tip_pct,
    avg((coalesce(tip_amount, 0) = 0)::INT) AS zero_tip_rate, avg(passenger_count) AS avg_passenger_count
FROM valid_trips
GROUP BY service_type, trip_month, payment_type
