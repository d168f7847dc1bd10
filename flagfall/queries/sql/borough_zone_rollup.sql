WITH levels AS (
    SELECT trip_month, ['zone', 'borough', NULL, 'city'][grouping(pu_borough, pu_location_id) + 1] AS geo_level,
        pu_borough AS borough, pu_location_id AS location_id, count(*) AS trip_count,
        sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_trip_distance
    FROM fact WHERE is_valid_trip
    GROUP BY trip_month, ROLLUP (pu_borough, pu_location_id)
)
SELECT c.*, c.trip_count / p.trip_count AS parent_share
FROM levels c
JOIN levels p
    ON p.trip_month = c.trip_month AND p.geo_level = if(c.geo_level = 'zone', 'borough', 'city')
    AND p.borough IS NOT DISTINCT FROM if(c.geo_level = 'zone', c.borough, NULL)
