SELECT lake_root, service, source_year, source_month, observed_at, etag, last_modified, content_length,
    source_metadata_changed, is_current
FROM observations
