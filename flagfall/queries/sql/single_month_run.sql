WITH totals AS (
    SELECT count(*) AS n, sum(total_amount) AS amount, count(DISTINCT [pickup_date]) AS days,
        count(DISTINCT (pickup_date, pickup_hour, pu_location_id)) AS hours
    FROM trips
    WHERE service_type = 'yellow' AND dataset_month = '2018-01'
)
SELECT counted.* FROM totals, LATERAL (VALUES
    ('bronze_yellow', n, n, amount),
    ('silver_yellow', n, n, amount),
    ('trips_yellow', n, n, amount),
    ('quality_yellow', least(n, 1), n, NULL),
    ('daily_yellow', days, n, amount),
    ('hourly_yellow', hours, n, amount)
) counted(table_name, row_count, trip_count, total_amount_sum)
UNION ALL
SELECT 'zones', count(*), NULL, NULL FROM zones
