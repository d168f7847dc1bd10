-- The views that every definition in this folder may use. They are put in front of it.
WITH
yellow AS (
    SELECT 'yellow' AS service_type, *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts
    FROM (
        SELECT *, 'archive' AS edition, 1 AS revision FROM yellow_archive
        UNION ALL BY NAME
        SELECT *, 'first' AS edition, 1 AS revision FROM yellow_trips
        UNION ALL BY NAME
        SELECT * EXCLUDE (passenger_count, ratecodeid, congestion_surcharge), 'reissue' AS edition FROM yellow_reissues
    )
),
green AS (
    SELECT 'green' AS service_type, *, lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts,
        'first' AS edition, 1 AS revision
    FROM green_trips
),
all_editions AS (
    SELECT *,
        vendorid AS vendor_id, ratecodeid AS rate_code_id,
        pulocationid AS pu_location_id, dolocationid AS do_location_id,
        printf('%04d-%02d', source_year, source_month) AS dataset_month,
        make_date(source_year, source_month, 1) AS source_start,
        pickup_ts::DATE AS pickup_date,
        strftime(pickup_ts, '%Y-%m') AS trip_month,
        hour(pickup_ts)::INT AS pickup_hour,
        coalesce(isodow(pickup_ts) >= 6, false) AS is_weekend,
        ['winter', 'spring', 'summer', 'fall'][month(pickup_ts) % 12 // 3 + 1] AS season_name,
        CASE
            WHEN pickup_hour BETWEEN 5 AND 11 THEN 'morning'
            WHEN pickup_hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN pickup_hour BETWEEN 17 AND 21 THEN 'evening'
            ELSE 'night'
        END AS day_part,
        (floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts)))::BIGINT AS secs,
        round(secs / 60, 6) AS trip_duration_minutes,
        (secs BETWEEN 0 AND 86400) IS TRUE AS is_valid_duration,
        (trip_distance BETWEEN 0 AND 100) IS TRUE AS is_valid_distance,
        (total_amount BETWEEN 0 AND 1000) IS TRUE AS is_valid_total_amount,
        is_valid_duration AND is_valid_distance AND is_valid_total_amount AS is_valid_trip
    FROM (FROM yellow UNION ALL BY NAME FROM green)
),
present_editions AS (
    FROM all_editions
    QUALIFY rank() OVER (PARTITION BY service_type, dataset_month ORDER BY edition = 'reissue' DESC, revision DESC) = 1
),
trips AS (FROM all_editions WHERE edition = 'first'),
valid_trips AS (FROM trips WHERE is_valid_trip),
silver AS (
    SELECT * REPLACE (trip_type::DOUBLE AS trip_type),
        week(pickup_ts)::INT AS pickup_week,
        quarter(pickup_ts)::INT AS pickup_quarter,
        if(secs BETWEEN 1 AND 86400 AND trip_distance > 0, trip_distance / (trip_duration_minutes / 60), NULL)
            AS avg_speed_mph,
        if(trip_distance > 0, total_amount / trip_distance, NULL) AS fare_per_mile,
        if(fare_amount > 0, tip_amount / fare_amount, NULL) AS tip_pct,
        (airport_fee > 0) IS TRUE AS has_airport_fee,
        (congestion_surcharge > 0) IS TRUE AS has_congestion_surcharge,
        (secs > 14400) IS TRUE AS is_outlier_trip_duration,
        (trip_distance > 60) IS TRUE AS is_outlier_trip_distance,
        (total_amount > 300) IS TRUE AS is_outlier_total_amount,
        is_outlier_trip_duration::INT + is_outlier_trip_distance::INT + is_outlier_total_amount::INT AS dq_warning_count
    FROM trips
),
zones AS (
    SELECT locationid AS location_id, borough, zone_name, service_zone,
        zone_name ILIKE '%airport%' AND lower(borough) NOT IN ('ewr', 'unknown', 'n/a') AS is_airport_zone,
        lower(borough) NOT IN ('unknown', 'n/a') AND lower(zone_name) <> 'n/a' AS is_mapped_zone
    FROM zone_lookup
),
fact AS (
    SELECT s.*,
        a.zone_name AS pu_zone_name, a.borough AS pu_borough, a.service_zone AS pu_service_zone,
        b.zone_name AS do_zone_name, b.borough AS do_borough, b.service_zone AS do_service_zone,
        a.is_airport_zone IS TRUE AS pu_is_airport_zone, a.is_mapped_zone IS NOT TRUE AS has_unmapped_pu_zone,
        b.is_airport_zone IS TRUE AS do_is_airport_zone, b.is_mapped_zone IS NOT TRUE AS has_unmapped_do_zone,
        pu_is_airport_zone OR do_is_airport_zone AS is_airport_trip,
        has_unmapped_pu_zone OR has_unmapped_do_zone AS has_unmapped_zone,
        (a.borough = b.borough) IS TRUE AS is_intra_borough_trip,
        (a.borough <> b.borough) IS TRUE AS is_inter_borough_trip,
        year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month,
        dayofweek(pickup_ts)::INT + 1 AS dow,
        (NOT is_weekend AND (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19)) IS TRUE AS is_peak_commute,
        (tip_amount <> 0) IS NOT TRUE AS is_zero_tip,
        (trip_distance <> 0) IS NOT TRUE AS is_zero_distance,
        (fare_amount NOT BETWEEN 0 AND 750 OR total_amount NOT BETWEEN 0 AND 1000) IS TRUE AS has_implausible_fare,
        CASE
            WHEN NOT is_valid_trip THEN 'invalid_trip'
            WHEN has_unmapped_zone THEN 'unmapped_zone'
            WHEN has_implausible_fare THEN 'implausible_fare'
            WHEN secs > 14400 THEN 'outlier_trip_duration'
            WHEN trip_distance > 60 THEN 'outlier_trip_distance'
            WHEN total_amount > 300 THEN 'outlier_total_amount'
            WHEN is_zero_distance THEN 'zero_distance'
        END AS quarantine_reason
    FROM silver s
    LEFT JOIN zones a ON a.location_id = s.pu_location_id
    LEFT JOIN zones b ON b.location_id = s.do_location_id
),
measure_values AS (
    UNPIVOT (
        SELECT service_type, source_start, fare_amount, total_amount, trip_distance, secs::DOUBLE AS duration_seconds
        FROM trips
    ) ON fare_amount, total_amount, trip_distance, duration_seconds INTO NAME measure_name VALUE v
),
source_cells AS (
    SELECT 'yellow' AS service_type, * FROM (
        SELECT edition, row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (edition))::VARCHAR
        FROM (SELECT 'archive' AS edition, * FROM yellow_archive UNION ALL SELECT 'first', * FROM yellow_trips)
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (edition, row_id, source_year, source_month))))
    UNION ALL
    SELECT 'green', * FROM (
        SELECT 'first' AS edition, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM green_trips
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (edition, row_id, source_year, source_month))))
),
reissued_cells AS (
    FROM (FROM yellow_reissues QUALIFY revision = max(revision) OVER (PARTITION BY source_year, source_month))
    UNPIVOT INCLUDE NULLS
        (v FOR column_name IN (passenger_count, ratecodeid, congestion_surcharge, airport_fee::VARCHAR))
),
drifting_cells AS (
    SELECT service, printf('%04d-%02d', source_year::INT, source_month::INT) AS dataset_month, column_name,
        v IS NULL AS was_null,
        if(NOT is_text OR regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?'), TRY_CAST(v AS DOUBLE), NULL)
            AS number
    FROM (
        SELECT service_type AS service, source_year, source_month, column_name, v, false AS is_text, 1 AS revision
        FROM source_cells
        WHERE column_name IN ('passenger_count', 'ratecodeid', 'congestion_surcharge', 'airport_fee')
            OR service = 'green' AND column_name IN ('ehail_fee', 'payment_type', 'trip_type')
        UNION ALL
        SELECT 'yellow', source_year::VARCHAR, source_month::VARCHAR, column_name, v,
            column_name <> 'airport_fee', revision
        FROM reissued_cells
    )
    QUALIFY revision = max(revision) OVER (PARTITION BY service, dataset_month)
),
datasets AS (
    SELECT service, printf('%04d-%02d', source_year, source_month) AS dataset,
        source_year AS "year", source_month AS "month", count(edition) AS records,
        count(pickup_date) AS dated_records, count(DISTINCT pickup_date)::INT AS active_days
    FROM (
        SELECT service_type AS service, source_year, source_month, edition, pickup_date
        FROM all_editions WHERE edition <> 'reissue'
        UNION ALL BY NAME
        SELECT service, source_year, source_month FROM source_files
    )
    GROUP BY ALL
),
dataset_nulls AS (
    SELECT d.*, if(service = 'yellow', 19, 20) AS columns_count, records * columns_count AS cells,
        coalesce(nulls, 0) AS null_cells, if(cells = 0, 0, 100 * null_cells / cells) AS null_pct
    FROM datasets d
    LEFT JOIN (
        SELECT service_type AS service, source_year::INT AS "year", source_month::INT AS "month", count(*) AS nulls
        FROM source_cells WHERE v IS NULL GROUP BY ALL
    ) USING (service, "year", "month")
    WHERE service IN ('yellow', 'green')
),
observations AS (
    SELECT *,
        lag(observed_at) OVER in_order IS NOT NULL AND fingerprint IS DISTINCT FROM lag(fingerprint) OVER in_order
            AS source_metadata_changed,
        lead(observed_at) OVER in_order IS NULL AS is_current
    FROM (SELECT DISTINCT *, to_json([etag, last_modified, content_length::VARCHAR]) AS fingerprint
        FROM source_observations)
    WINDOW in_order AS (PARTITION BY lake_root, service, source_year, source_month ORDER BY observed_at)
),
files AS (
    SELECT lake_root, service, printf('%04d-%02d', source_year, source_month) AS dataset_month, file_columns
    FROM observations WHERE is_current AND file_columns IS NOT NULL
),
file_types AS (
    SELECT lake_root, service, dataset_month, entry.col_name AS column_name, arg_min(entry.col_type, place) AS dtype
    FROM (SELECT *, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS place FROM files)
    WHERE entry.col_name IS NOT NULL AND entry.col_type IS NOT NULL
    GROUP BY ALL
),
type_grid AS (
    SELECT lake_root, service, column_name, dataset_month, dtype
    FROM files
    JOIN (SELECT DISTINCT lake_root, service, column_name FROM file_types) USING (lake_root, service)
    LEFT JOIN file_types USING (lake_root, service, dataset_month, column_name)
),
stale AS (
    SELECT *, row_number() OVER (PARTITION BY lake_root, service ORDER BY source_year, source_month)::INT AS work_rank
    FROM (
        SELECT lake_root, service, source_year, source_month,
            CASE
                WHEN g.stage IS NULL THEN NULL
                WHEN g.transformation_version IS DISTINCT FROM 'v3' THEN 'transformation_version_changed'
                WHEN source_year * 100 + source_month >= 201903
                    AND o.fingerprint <> to_json([f.etag, f.last_modified, f.content_length::VARCHAR])
                    THEN 'source_republish'
            END AS reprocess_reason,
            if(reprocess_reason = 'transformation_version_changed', 'bronze', 'ingestion') AS start_stage
        FROM (SELECT lake_root FROM stage_states UNION SELECT lake_root FROM source_observations)
        JOIN source_files f ON f.source_year * 100 + f.source_month BETWEEN 201401 AND 202002
        LEFT JOIN (
            SELECT DISTINCT ON (lake_root, service, source_year, source_month) * EXCLUDE (reprocess_reason)
            FROM stage_states WHERE stage = 'gold' ORDER BY recorded_at DESC, transformation_version DESC NULLS LAST
        ) g USING (lake_root, service, source_year, source_month)
        LEFT JOIN (FROM observations WHERE is_current) o USING (lake_root, service, source_year, source_month)
        WHERE g.stage IS NULL OR reprocess_reason IS NOT NULL
    )
),
usable_readings AS (FROM weather_readings WHERE obs_value <> -9999 AND quality_flag IS NULL),
weather_days AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM weather_readings
),
weather AS (
    SELECT obs_date AS weather_date,
        avg(obs_value) FILTER (obs_type = 'TMAX') / 10 AS tmax_c,
        avg(obs_value) FILTER (obs_type = 'TMIN') / 10 AS tmin_c,
        avg(obs_value) FILTER (obs_type = 'PRCP') / 10 AS precipitation_mm,
        avg(obs_value) FILTER (obs_type = 'SNOW') AS snow_mm,
        count(DISTINCT station_id)::INT AS station_count,
        CASE
            WHEN precipitation_mm >= 25 OR snow_mm >= 100 OR tmax_c >= 35 OR tmin_c <= -10 THEN 'severe'
            WHEN snow_mm > 0 THEN 'snow'
            WHEN precipitation_mm >= 1 THEN 'rain'
            WHEN precipitation_mm IS NOT NULL THEN 'dry'
            ELSE 'unknown'
        END AS weather_condition
    FROM weather_days
    LEFT JOIN (
        SELECT DISTINCT ON (station_id, obs_date, obs_type) * FROM usable_readings
        WHERE obs_type IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') ORDER BY received_at DESC, obs_value DESC
    ) USING (obs_date)
    GROUP BY obs_date
)
