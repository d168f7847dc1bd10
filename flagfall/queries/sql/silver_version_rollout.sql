SELECT silver_version, dataset_month, row_count, valid_trip_count, if(silver_version = 1, flags, NULL) AS flag_count,
    passenger_count_sum, congestion_surcharge_sum, total_amount_sum,
    if(silver_version = 2, fees, NULL) AS cordon_fee_sum
FROM (
    SELECT unnest([1, 2]) AS silver_version, dataset_month, count(*) AS row_count,
        count(*) FILTER (is_valid_trip) AS valid_trip_count, count(store_and_fwd_flag) AS flags,
        sum(total_amount) AS total_amount_sum, sum(cordon_fee) AS fees
    FROM present_editions WHERE service_type = 'yellow' GROUP BY dataset_month
)
JOIN (
    SELECT dataset_month, sum(number) FILTER (column_name = 'passenger_count') AS passenger_count_sum,
        sum(number) FILTER (column_name = 'congestion_surcharge') AS congestion_surcharge_sum
    FROM drifting_cells WHERE service = 'yellow' GROUP BY ALL
) USING (dataset_month)
