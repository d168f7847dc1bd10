WITH pickups AS (
    SELECT pu_location_id, pickup_ts,
        pickup_ts > lag(pickup_ts) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) + INTERVAL 15 MINUTE
            AS after_pause
    FROM trips WHERE trip_month = dataset_month AND pu_location_id IS NOT NULL
)
SELECT pu_location_id, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) AS spell
    FROM pickups)
GROUP BY pu_location_id, spell
HAVING count(*) >= 2
