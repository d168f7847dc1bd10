SELECT service_type, pickup_date, pu_borough, holiday IS NOT NULL AS is_holiday,
    coalesce(weather_condition, 'unknown') AS weather_condition,
    count(*) AS trip_count, count(*) FILTER (is_airport_trip) AS airport_trip_count,
    sum(total_amount) AS total_amount_sum
FROM fact
LEFT JOIN weather ON weather_date = pickup_date
LEFT JOIN (SELECT DISTINCT starts_at::DATE AS holiday FROM city_events WHERE event_kind = 'holiday')
    ON holiday = pickup_date
GROUP BY ALL
