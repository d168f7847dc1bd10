WITH routes AS (
    SELECT service_type, date_trunc('month', pickup_ts) AS month_start, pu_location_id, do_location_id,
        count(*) AS n, sum(fare_amount) AS fares
    FROM valid_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND fare_amount > 0 AND fare_amount <= 750
    GROUP BY ALL
),
links AS (
    SELECT service_type, strftime(month_start, '%Y-%m') AS trip_month, sum(r.fares) / sum(r.n) AS avg_fare_amount,
        count(p.n) AS matched_routes, sum(p.n * r.fares / r.n) / sum(p.fares) AS link_ratio
    FROM routes r
    LEFT JOIN (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM routes) p
        USING (service_type, month_start, pu_location_id, do_location_id)
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link_ratio, 1)) OVER (PARTITION BY service_type ORDER BY trip_month) AS fare_index
FROM links
