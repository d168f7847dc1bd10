SELECT lake_root, service, source_year, source_month, reprocess_reason, start_stage, work_rank FROM stale
