WITH tags AS (
    SELECT DISTINCT locationid, lower(trim(raw_tag, ' ')) AS tag
    FROM (SELECT locationid, unnest(cluster_tags) AS raw_tag FROM zone_lookup)
    WHERE tag <> ''
)
SELECT coalesce(a.tag, 'unassigned') AS pu_cluster, coalesce(b.tag, 'unassigned') AS do_cluster, day_part,
    count(*) AS trip_count, sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_trip_distance
FROM valid_trips
LEFT JOIN tags a ON a.locationid = pu_location_id
LEFT JOIN tags b ON b.locationid = do_location_id
GROUP BY ALL
