WITH periods AS (
    SELECT service_type, grain, date_trunc(grain, pickup_ts)::DATE AS period_start,
        count(*) AS trip_count, avg(fare_amount) AS avg_fare_amount
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM valid_trips)
    GROUP BY ALL
)
SELECT p.*, coalesce(q.trip_count, 0) AS previous_trip_count, q.avg_fare_amount AS previous_avg_fare_amount,
    p.trip_count / q.trip_count AS trip_ratio, p.avg_fare_amount / nullif(q.avg_fare_amount, 0) AS fare_ratio
FROM periods p
LEFT JOIN periods q
    ON q.service_type = p.service_type AND q.grain = p.grain
    AND q.period_start = p.period_start - ('1 ' || p.grain)::INTERVAL
