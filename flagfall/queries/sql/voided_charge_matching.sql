WITH amounts AS (
    SELECT service_type, trip_month, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
        abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS voids,
        least(count(*) FILTER (total_amount < 0), count(*) FILTER (total_amount > 0)) AS pairs
    FROM trips GROUP BY ALL
)
SELECT service_type, trip_month, sum(voids)::BIGINT AS void_count, sum(pairs)::BIGINT AS matched_count,
    sum(voids - pairs)::BIGINT AS unmatched_count,
    coalesce(sum(pairs * amount) FILTER (pairs > 0), 0) AS matched_amount,
    coalesce(sum((voids - pairs) * amount) FILTER (voids > pairs), 0) AS unmatched_amount
FROM amounts
WHERE voids > 0
GROUP BY ALL
