WITH loaded AS (
    SELECT printf('%04d-%02d', source_year, source_month) AS dataset_month, turn,
        COLUMNS(* EXCLUDE (source_year, source_month, revision, turn)) IS NOT NULL
    FROM (
        SELECT *, 1 AS turn FROM yellow_archive
        UNION ALL BY NAME SELECT *, 2 AS turn FROM yellow_trips
        UNION ALL BY NAME SELECT *, 3 AS turn FROM yellow_reissues
    )
    QUALIFY rank() OVER (PARTITION BY source_year, source_month ORDER BY turn DESC, revision DESC) = 1
)
SELECT dataset_month, column_name, column_name <> if(turn = 3, 'store_and_fwd_flag', 'cordon_fee') AS in_source,
    count(*) AS row_count, count(*) FILTER (is_filled) AS filled_count
FROM loaded UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (dataset_month, turn))))
GROUP BY ALL
