WITH flows AS (
    SELECT trip_month, pu_location_id, do_location_id, count(*) AS trip_count,
        avg(total_amount) AS avg_total_amount, quantile_disc(secs, 0.5) AS median_duration_seconds
    FROM valid_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, f.trip_count / sum(f.trip_count) OVER (PARTITION BY f.trip_month, f.pu_location_id) AS origin_share,
    coalesce(r.trip_count, 0) AS reverse_trip_count
FROM flows f
LEFT JOIN flows r
    ON r.trip_month = f.trip_month AND r.pu_location_id = f.do_location_id AND r.do_location_id = f.pu_location_id
