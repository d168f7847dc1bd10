WITH reissued AS (FROM present_editions WHERE edition = 'reissue'),
affected AS (
    SELECT pickup_date FROM reissued
    UNION
    SELECT pickup_date FROM trips SEMI JOIN reissued USING (service_type, dataset_month)
)
SELECT pickup_date, count(*) AS trip_count, count(*) FILTER (is_valid_trip) AS valid_trip_count,
    sum(total_amount) AS total_amount_sum, quantile_disc(total_amount, 0.5) AS median_total_amount,
    EXISTS (FROM affected a WHERE a.pickup_date IS NOT DISTINCT FROM t.pickup_date) AS was_refreshed
FROM present_editions t
WHERE service_type = 'yellow' AND edition <> 'archive'
GROUP BY pickup_date
