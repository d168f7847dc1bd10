WITH times AS (
    SELECT lake_root, service, source_year, source_month, max(recorded_at) AS last_recorded_at,
        max(recorded_at) FILTER (stage = 'ingestion') AS i, max(recorded_at) FILTER (stage = 'bronze') AS b,
        max(recorded_at) FILTER (stage = 'silver') AS s, max(recorded_at) FILTER (stage = 'gold') AS g,
        CASE
            WHEN i IS NULL THEN 4
            WHEN b IS NULL OR b < i THEN 3
            WHEN s IS NULL OR s < greatest(i, b) THEN 2
            WHEN g IS NULL OR g < greatest(i, b, s) THEN 1
        END AS stages_left
    FROM stage_states
    WHERE stage IN ('ingestion', 'bronze', 'silver', 'gold')
    GROUP BY lake_root, service, source_year, source_month
)
SELECT lake_root, service, source_year, source_month,
    ['gold', 'silver', 'bronze', 'ingestion'][stages_left] AS restart_stage, stages_left, last_recorded_at
FROM times
WHERE stages_left IS NOT NULL
