WITH days AS (
    SELECT airport_code, traffic_date, arriving_passengers,
        (SELECT count(*) FROM valid_trips WHERE pu_location_id = locationid AND pickup_date = traffic_date)
            AS pickup_count
    FROM airport_traffic
    QUALIFY row_number() OVER (
        PARTITION BY airport_code, traffic_date
        ORDER BY published_at DESC, arriving_passengers DESC NULLS LAST, locationid DESC NULLS LAST
    ) = 1
),
norms AS (
    SELECT airport_code, year(traffic_date) AS norm_year, 1000 * sum(pickup_count) / sum(arriving_passengers) AS norm
    FROM days WHERE arriving_passengers > 0 GROUP BY ALL
)
SELECT d.*, if(arriving_passengers > 0, 1000 * pickup_count / arriving_passengers, NULL) AS pickups_per_1000,
    100 * pickups_per_1000 / nullif(norm, 0) AS demand_index
FROM days d LEFT JOIN norms n ON n.airport_code = d.airport_code AND norm_year = year(traffic_date)
