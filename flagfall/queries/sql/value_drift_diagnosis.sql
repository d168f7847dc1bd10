WITH months AS (
    SELECT service, dataset_month, column_name, count(*) FILTER (was_null) AS null_count,
        count(*) FILTER (NOT was_null AND isfinite(number) IS NOT TRUE) AS unusable_count,
        count(*) FILTER (isfinite(number)) AS number_count,
        count(*) FILTER (isfinite(number) AND number <> floor(number)) AS fractional_count
    FROM drifting_cells GROUP BY ALL
),
linked AS (
    SELECT *, (
        SELECT max(dataset_month) FROM months p
        WHERE p.service = m.service AND p.column_name = m.column_name
            AND p.dataset_month < m.dataset_month AND p.number_count > 0
    ) AS previous_month
    FROM months m
),
shares AS (
    SELECT service, dataset_month, column_name, number, count(*) / any_value(number_count) AS part
    FROM drifting_cells JOIN months USING (service, dataset_month, column_name) WHERE isfinite(number) GROUP BY ALL
),
compared AS (
    SELECT m.service, m.dataset_month, m.column_name, number,
        max(part) FILTER (s.dataset_month = m.dataset_month) AS later,
        max(part) FILTER (s.dataset_month = previous_month) AS earlier
    FROM linked m
    JOIN shares s ON s.service = m.service AND s.column_name = m.column_name
        AND s.dataset_month IN (m.dataset_month, previous_month)
    WHERE previous_month IS NOT NULL AND number_count > 0
    GROUP BY ALL
)
SELECT * FROM linked
LEFT JOIN (
    SELECT service, dataset_month, column_name, count(*) - count(earlier) AS new_values,
        sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS value_shift
    FROM compared GROUP BY ALL
) USING (service, dataset_month, column_name)
