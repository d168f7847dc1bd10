SELECT lake_root, service, source_year, source_month, stage, recorded_at, transformation_version, run_id,
    transformation_version IS NOT DISTINCT FROM 'v3' AS is_current
FROM stage_states
QUALIFY row_number() OVER (
    PARTITION BY lake_root, service, source_year, source_month, stage
    ORDER BY recorded_at DESC, transformation_version DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
