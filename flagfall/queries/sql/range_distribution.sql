SELECT service_type, measure_name, count(*) AS value_count, min(v) AS min_value, max(v) AS max_value,
    quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.9) AS p90, quantile_disc(v, 0.99) AS p99,
    100 * avg((v < 0)::INT) AS negative_pct, 100 * avg((v = 0)::INT) AS zero_pct,
    100 * avg((v > upper_limit)::INT) AS over_limit_pct
FROM measure_values
JOIN (
    VALUES ('fare_amount', 750), ('total_amount', 1000), ('trip_distance', 100), ('duration_seconds', 86400)
) limits(measure_name, upper_limit) USING (measure_name)
GROUP BY ALL
