SELECT lake_root, service, source_year, source_month, observed_at,
    min(recorded_at) FILTER (stage = 'gold' AND recorded_at BETWEEN observed_at AND observed_at + INTERVAL 1 HOUR)
        AS gold_at,
    gold_at IS NULL AS is_overdue
FROM observations LEFT JOIN stage_states USING (lake_root, service, source_year, source_month)
GROUP BY lake_root, service, source_year, source_month, observed_at
