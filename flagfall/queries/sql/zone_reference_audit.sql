WITH used AS (
    SELECT unnest(['pickup', 'dropoff']) AS trip_end, unnest([pu_location_id, do_location_id]) AS location_id,
        dataset_month
    FROM trips
)
SELECT trip_end, location_id,
    CASE
        WHEN location_id IS NULL THEN 'null_id'
        WHEN borough IS NULL THEN 'absent'
        WHEN dataset_month IS NULL THEN 'unused'
        WHEN NOT is_mapped_zone THEN 'unmapped'
    END AS finding,
    count(dataset_month) AS trip_count, min(dataset_month) AS first_month, max(dataset_month) AS last_month
FROM used
FULL JOIN (SELECT *, unnest(['pickup', 'dropoff']) AS trip_end FROM zones) USING (trip_end, location_id)
WHERE finding IS NOT NULL
GROUP BY ALL
