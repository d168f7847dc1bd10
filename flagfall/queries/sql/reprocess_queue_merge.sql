WITH latest AS (
    FROM reprocess_requests
    QUALIFY row_number() OVER (
        PARTITION BY lake_root, service, source_year, source_month
        ORDER BY requested_at DESC, reason DESC, start_stage DESC, requested_by DESC,
            transformation_version DESC NULLS LAST
    ) = 1
)
SELECT lake_root, service, source_year, source_month, requested_at, reason, start_stage, requested_by,
    r.transformation_version,
    if(bool_or(recorded_at >= requested_at), 'completed', 'pending') AS status,
    max(recorded_at) FILTER (recorded_at >= requested_at) AS completed_at
FROM latest r
LEFT JOIN (FROM stage_states WHERE stage = 'gold' AND reprocess_reason <> 'manual_override')
    USING (lake_root, service, source_year, source_month)
GROUP BY ALL
