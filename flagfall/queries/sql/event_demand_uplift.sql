WITH spans AS (
    SELECT DISTINCT event_id, event_kind, locationid, weeks_back,
        starts_at - INTERVAL (weeks_back) WEEK AS begins, ends_at + INTERVAL 1 HOUR - INTERVAL (weeks_back) WEEK AS ends
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS weeks_back FROM city_events WHERE ends_at > starts_at)
),
counted AS (
    SELECT event_id, event_kind, weeks_back,
        count(pickup_ts) FILTER (locationid IS NULL OR locationid = pu_location_id) AS n
    FROM spans LEFT JOIN valid_trips ON pickup_ts >= begins AND pickup_ts < ends
    GROUP BY ALL
)
SELECT event_id, event_kind, max(n) FILTER (weeks_back = 0) AS trip_count,
    avg(n) FILTER (weeks_back > 0) AS baseline_trips, trip_count / nullif(baseline_trips, 0) AS uplift
FROM counted
GROUP BY event_id, event_kind
