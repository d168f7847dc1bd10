WITH rides AS (
    FROM valid_trips JOIN zones ON location_id = pu_location_id
    WHERE secs BETWEEN 1 AND 14400 AND trip_distance > 0 AND trip_distance <= 60
)
SELECT borough, is_weekend, pickup_hour, count(*) AS trip_count, sum(trip_distance) / (sum(secs) / 3600) AS speed_mph,
    free_flow_mph, free_flow_mph / speed_mph AS congestion_index
FROM rides
LEFT JOIN (
    SELECT borough, sum(trip_distance) / (sum(secs) / 3600) AS free_flow_mph
    FROM rides WHERE pickup_hour <= 4 GROUP BY ALL
) USING (borough)
GROUP BY borough, is_weekend, pickup_hour, free_flow_mph
