SELECT service_type, dataset_month, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance,
    payment_type, fare_amount, tip_amount, total_amount, trip_duration_minutes, is_valid_trip, dq_warning_count
FROM silver
