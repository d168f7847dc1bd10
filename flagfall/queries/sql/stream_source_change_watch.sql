SELECT lake_root, service, source_year, source_month,
    count(*) OVER history AS observation_count,
    count(*) FILTER (source_metadata_changed) OVER history AS change_count,
    max(observed_at) FILTER (source_metadata_changed) OVER history AS last_changed_at,
    observed_at, etag, last_modified, content_length
FROM observations
WINDOW history AS (PARTITION BY lake_root, service, source_year, source_month)
QUALIFY is_current
