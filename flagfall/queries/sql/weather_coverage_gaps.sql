WITH missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY station_id, obs_type ORDER BY obs_date)::INT AS run
    FROM (
        SELECT *, unnest((SELECT list(obs_date) FROM weather_days)) AS obs_date
        FROM (SELECT DISTINCT station_id, obs_type FROM weather_readings)
    ) ANTI JOIN usable_readings USING (station_id, obs_type, obs_date)
),
gaps AS (
    SELECT station_id, obs_type, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days
    FROM missing GROUP BY station_id, obs_type, run
)
SELECT *, (SELECT count(*) FROM trips WHERE pickup_date BETWEEN gap_start AND gap_end) AS trip_count
FROM gaps
WHERE gap_days >= 2
