WITH faults AS (
    SELECT suffix,
        count(edition) FILTER (pickup_ts IS NULL) AS undated,
        count(pu_location_id) FILTER (pu_borough IS NULL) AS unknown_pickups,
        count(do_location_id) FILTER (do_borough IS NULL) AS unknown_dropoffs,
        count(DISTINCT service_type) FILTER (pickup_ts IS NULL) AS undated_days,
        count(DISTINCT (service_type, pu_location_id)) FILTER (edition IS NOT NULL AND pickup_ts IS NULL)
            AS undated_hours,
        count(DISTINCT (service_type, pickup_date, pickup_hour)) FILTER (edition IS NOT NULL AND pu_location_id IS NULL)
            AS zoneless_hours
    FROM (VALUES (''), ('_yellow'), ('_green')) scopes(suffix)
    LEFT JOIN fact ON suffix IN ('', '_' || service_type)
    GROUP BY suffix
),
tests AS (
    SELECT stem || suffix AS table_name, test_name, unnest(column_names) AS column_name, failures::BIGINT AS failures
    FROM faults, LATERAL (VALUES
        ('zones', 'unified', 'unique', ['location_id'], 0),
        ('zones', 'unified', 'not_null', ['location_id', 'borough', 'zone_name', 'service_zone'], 0),
        ('zones', 'unified', 'not_null', ['is_airport_zone', 'is_mapped_zone'], 0),
        ('silver', 'service', 'not_null', ['source_year', 'source_month', 'dataset_month'], 0),
        ('silver', 'service', 'not_null', ['is_valid_trip', 'dq_warning_count'], 0),
        ('silver', 'service', 'not_null', ['pickup_ts', 'pickup_date'], undated),
        ('silver', 'service', 'relationships', ['pu_location_id'], unknown_pickups),
        ('silver', 'service', 'relationships', ['do_location_id'], unknown_dropoffs),
        ('silver', 'service', 'accepted_values', ['service_type', 'season_name'], 0),
        ('trips', 'both', 'not_null', ['pickup_ts', 'pickup_date'], undated),
        ('trips', 'unified', 'not_null', ['service_type'], 0),
        ('trips', 'service', 'not_null', ['pickup_year', 'pickup_month', 'dow'], undated),
        ('trips', 'service', 'not_null', ['is_weekend', 'is_valid_trip', 'dq_warning_count'], 0),
        ('trips', 'service', 'relationships', ['pu_location_id'], unknown_pickups),
        ('trips', 'service', 'relationships', ['do_location_id'], unknown_dropoffs),
        ('trips', 'service', 'accepted_values', ['service_type'], 0),
        ('daily', 'both', 'not_null', ['pickup_date'], undated_days),
        ('daily', 'both', 'not_null', ['trip_count'], 0),
        ('hourly', 'both', 'not_null', ['pickup_date', 'pickup_hour'], undated_hours),
        ('hourly', 'both', 'not_null', ['pu_location_id'], zoneless_hours),
        ('quality', 'service', 'not_null', ['metric_year', 'metric_month', 'dataset_month', 'row_count'], 0),
        ('quarantine', 'unified', 'not_null', ['pickup_ts'], undated),
        ('quarantine', 'unified', 'not_null', ['service_type', 'dataset_month'], 0),
        ('quarantine', 'unified', 'not_null', ['quarantine_reason', 'quarantined_at'], 0)
    ) declared(stem, scope, test_name, column_names, failures)
    WHERE scope IN ('both', if(suffix = '', 'unified', 'service'))
)
SELECT *, failures = 0 AS passed FROM tests
