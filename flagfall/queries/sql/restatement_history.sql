WITH builds AS (
    SELECT lake_root, service, source_year, source_month, recorded_at AS built_at,
        max(transformation_version) AS transformation_version
    FROM stage_states WHERE stage = 'gold' GROUP BY ALL
),
compared AS (
    SELECT b.*, observed_at, etag, lead(built_at) OVER in_order AS replaced_at,
        row_number() OVER in_order = 1 AS is_first,
        transformation_version IS DISTINCT FROM lag(transformation_version) OVER in_order AS new_code,
        [etag, last_modified, content_length::VARCHAR]
            IS DISTINCT FROM lag([etag, last_modified, content_length::VARCHAR]) OVER in_order AS new_source
    FROM builds b
    ASOF LEFT JOIN observations o
        ON b.lake_root = o.lake_root AND b.service = o.service
        AND b.source_year = o.source_year AND b.source_month = o.source_month AND built_at >= observed_at
    WINDOW in_order AS (PARTITION BY b.lake_root, b.service, b.source_year, b.source_month ORDER BY built_at)
)
SELECT * EXCLUDE (is_first, new_code, new_source),
    CASE
        WHEN is_first THEN 'first'
        WHEN new_code AND new_source THEN 'both'
        WHEN new_code THEN 'code'
        WHEN new_source THEN 'source'
        ELSE 'rerun'
    END AS cause
FROM compared
