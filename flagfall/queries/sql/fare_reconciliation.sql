SELECT service_type, dataset_month, vendor_id, count(*) AS row_count,
    count(*) FILTER (total_amount IS NULL) AS unchecked_count, count(*) FILTER (gap > 0.005) AS mismatch_count,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS absolute_gap_sum
FROM (
    SELECT *, abs(total_amount - list_sum([
        0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, airport_fee, ehail_fee
    ])) AS gap
    FROM trips
)
GROUP BY ALL
