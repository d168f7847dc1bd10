SELECT service_type, dataset_month, source_year, source_month, pickup_ts, dropoff_ts,
    COLUMNS('^(pu|do)_(location_id|zone_name|borough)$'),
    total_amount, fare_amount, trip_distance, trip_duration_minutes, is_valid_trip, dq_warning_count,
    COLUMNS('^(has_unmapped_.._|has_implausible_|is_zero_|is_outlier_)'), quarantine_reason
FROM fact
WHERE quarantine_reason IS NOT NULL
