WITH keyed AS (
    SELECT service_type,
        CASE grouping(vendor_id, total_amount, fare_amount)
            WHEN 7 THEN 'times' WHEN 3 THEN 'identity' WHEN 1 THEN 'identity_total' ELSE 'all_columns'
        END AS candidate_key,
        count(*) AS copies, count(DISTINCT dataset_month) AS months
    FROM trips
    GROUP BY service_type, pickup_ts, dropoff_ts, ROLLUP (
        (vendor_id, pu_location_id, do_location_id),
        total_amount,
        (
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee,
            ehail_fee, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, trip_type
        )
    )
)
SELECT service_type, candidate_key, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (months > 1) AS cross_file_keys,
    max(copies) AS max_copies
FROM keyed
GROUP BY ALL
