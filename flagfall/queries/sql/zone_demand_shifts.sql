WITH counted AS (
    SELECT date_trunc('month', pickup_ts) AS month_start, location_id, zone_name, count(*) AS n
    FROM valid_trips JOIN zones ON location_id = pu_location_id GROUP BY ALL
),
earlier AS (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM counted)
SELECT strftime(month_start, '%Y-%m') AS trip_month, location_id, zone_name,
    coalesce(c.n, 0) AS trip_count, coalesce(e.n, 0) AS previous_trip_count,
    trip_count - previous_trip_count AS trip_change,
    row_number() OVER (PARTITION BY month_start ORDER BY abs(trip_change) DESC, location_id)::INT AS shift_rank
FROM counted c FULL JOIN earlier e USING (month_start, location_id, zone_name)
WHERE trip_change <> 0 AND month_start IN (SELECT month_start FROM counted INTERSECT SELECT month_start FROM earlier)
QUALIFY shift_rank <= 10
