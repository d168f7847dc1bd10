WITH days AS (
    SELECT unnest(generate_series(min(source_start), last_day(max(source_start)), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM trips
),
counted AS (
    SELECT borough, pickup_date, count(edition) AS trip_count
    FROM (SELECT pickup_date, unnest((SELECT list(DISTINCT borough) FROM zones)) AS borough FROM days)
    LEFT JOIN (SELECT pu_borough AS borough, pickup_date, edition FROM fact) USING (borough, pickup_date)
    GROUP BY ALL
)
SELECT c.borough, c.pickup_date, c.trip_count, quantile_disc(e.trip_count, 0.5) AS baseline,
    CASE WHEN c.trip_count < baseline / 2 THEN 'drop' WHEN c.trip_count > 1.5 * baseline THEN 'surge' ELSE 'normal' END
        AS demand_state
FROM counted c
JOIN counted e ON e.borough = c.borough AND c.pickup_date - e.pickup_date IN (7, 14, 21, 28, 35)
GROUP BY c.borough, c.pickup_date, c.trip_count
HAVING count(*) = 5
