SELECT *, count(*) AS row_count
FROM (
    SELECT service_type, 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS text_value,
        NULL::DOUBLE AS number_value
    FROM trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL
    SELECT service_type, 'ratecodeid', NULL, ratecodeid FROM trips WHERE ratecodeid NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT service_type, 'payment_type', NULL, payment_type FROM trips WHERE payment_type NOT IN (1, 2, 3, 4)
)
GROUP BY ALL
