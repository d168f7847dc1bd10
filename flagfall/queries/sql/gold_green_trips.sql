SELECT service_type, source_year, source_month, dataset_month, vendor_id, rate_code_id, season_name, dow, day_part,
    COLUMNS('^(pickup|dropoff|pu|do)_'), passenger_count, trip_distance, store_and_fwd_flag,
    payment_type, trip_type, extra, mta_tax, ehail_fee,
    COLUMNS('^(fare|tip|tolls|total)_amount$|^(improvement|congestion)_surcharge$'),
    trip_duration_minutes, avg_speed_mph, fare_per_mile, tip_pct, COLUMNS('^(has|is|dq)_')
FROM (SELECT * EXCLUDE (has_unmapped_zone) FROM fact)
WHERE service_type = 'green'
