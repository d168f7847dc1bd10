SELECT dataset_month, revision, count(*) AS row_count, count(*) FILTER (is_valid_trip) AS valid_trip_count,
    sum(total_amount) AS total_amount_sum, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts
FROM present_editions
WHERE service_type = 'yellow' AND edition <> 'archive'
GROUP BY ALL
