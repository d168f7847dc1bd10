WITH texts AS (
    SELECT *, if(regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?'), TRY_CAST(v AS DOUBLE), NULL) AS converted
    FROM yellow_reissues
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (passenger_count, ratecodeid, congestion_surcharge))
)
SELECT printf('%04d-%02d', source_year, source_month) AS dataset_month, revision, column_name,
    count(*) AS row_count, count(*) - count(v) AS null_count, count(v) - count(converted) AS failure_count,
    (count(v) - count(converted)) / count(*) AS failure_rate, sum(converted) AS value_sum
FROM texts
GROUP BY ALL
