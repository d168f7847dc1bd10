SELECT service_type, dataset_month, count(*) AS row_count,
    count(*) FILTER (pickup_ts IS NULL) AS null_pickup_rows,
    count(*) FILTER (
        (pu_location_id IS NOT NULL AND pu_borough IS NULL) OR (do_location_id IS NOT NULL AND do_borough IS NULL)
    ) AS unknown_zone_rows,
    count(*) FILTER (secs > 14400 OR trip_distance > 60 OR total_amount > 300) AS warning_rows,
    if(null_pickup_rows + unknown_zone_rows > 0, 'blocked', 'published') AS gate_status,
    if(gate_status = 'blocked', 0, row_count) AS published_rows
FROM fact
GROUP BY service_type, dataset_month
