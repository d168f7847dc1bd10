WITH pieces AS (
    SELECT service_type, trip_date, greatest(date_trunc('second', pickup_ts), trip_date) AS begins,
        least(date_trunc('second', dropoff_ts), trip_date + 1) AS ends
    FROM (SELECT *, unnest([pickup_date, pickup_date + 1]) AS trip_date FROM valid_trips)
    WHERE ends > begins
),
instants AS (
    SELECT service_type, trip_date, instant, count(*) AS under_way
    FROM (SELECT DISTINCT service_type, trip_date, begins AS instant FROM pieces)
    JOIN pieces USING (service_type, trip_date)
    WHERE begins <= instant AND instant < ends
    GROUP BY ALL
)
SELECT service_type, trip_date, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at, busy_seconds
FROM instants
JOIN (
    SELECT service_type, trip_date, sum(date_diff('second', begins, ends))::BIGINT AS busy_seconds
    FROM pieces GROUP BY ALL
) USING (service_type, trip_date)
GROUP BY ALL
