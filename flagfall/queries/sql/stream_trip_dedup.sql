SELECT DISTINCT service_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, total_amount FROM trips
