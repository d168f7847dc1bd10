WITH steps AS (
    SELECT dataset_month, revision, lag(revision) OVER (PARTITION BY dataset_month ORDER BY revision) AS earlier
    FROM all_editions WHERE edition = 'reissue' GROUP BY dataset_month, revision
)
SELECT s.dataset_month, s.revision, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
    trip_distance, fare_amount, tip_amount, total_amount,
    count(*) FILTER (if(earlier IS NULL, edition = 'first', edition = 'reissue' AND t.revision = earlier))
        AS old_copies,
    count(*) FILTER (edition = 'reissue' AND t.revision = s.revision) AS new_copies
FROM steps s
JOIN all_editions t ON t.service_type = 'yellow' AND t.dataset_month = s.dataset_month
GROUP BY ALL
HAVING old_copies <> new_copies
