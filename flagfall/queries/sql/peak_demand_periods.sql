WITH peaks AS (
    SELECT borough, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
    FROM valid_trips JOIN zones ON location_id = pu_location_id
    GROUP BY borough, hour_start
    QUALIFY 16 * n >= sum(n) OVER (PARTITION BY borough, hour_start::DATE)
),
starts AS (
    SELECT borough, hour_start AS period_start FROM peaks p
    WHERE NOT EXISTS (FROM peaks q WHERE q.borough = p.borough AND q.hour_start = p.hour_start - INTERVAL 1 HOUR)
)
SELECT p.borough, period_start, max(hour_start) + INTERVAL 1 HOUR AS period_end,
    count(*)::INT AS hour_count, sum(n)::BIGINT AS trip_count, max(n) AS max_hourly_trips
FROM peaks p ASOF JOIN starts s ON s.borough = p.borough AND hour_start >= period_start
GROUP BY ALL
