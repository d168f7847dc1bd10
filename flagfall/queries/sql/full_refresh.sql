WITH totals AS (
    SELECT suffix, count(edition) AS n, sum(total_amount) AS amount, count(DISTINCT dataset_month) AS months,
        count(DISTINCT (service_type, pickup_date)) FILTER (edition IS NOT NULL) AS days,
        count(DISTINCT (service_type, pickup_date, pickup_hour, pu_location_id)) FILTER (edition IS NOT NULL) AS hours
    FROM (VALUES (''), ('_yellow'), ('_green')) scopes(suffix)
    LEFT JOIN trips ON suffix IN ('', '_' || service_type)
    GROUP BY suffix
)
SELECT stem || suffix AS table_name, row_count, n AS trip_count, if(stem = 'quality', NULL, amount) AS total_amount_sum
FROM totals, LATERAL (
    VALUES ('bronze', n), ('silver', n), ('quality', months), ('trips', n), ('daily', days), ('hourly', hours)
) counted(stem, row_count)
WHERE suffix <> '' OR stem IN ('trips', 'daily', 'hourly')
UNION ALL
SELECT 'quarantine', count(*), count(*), sum(total_amount) FROM fact WHERE quarantine_reason IS NOT NULL
UNION ALL
SELECT 'zones', count(*), NULL, NULL FROM zones
