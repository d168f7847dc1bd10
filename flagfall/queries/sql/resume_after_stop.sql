SELECT service_type, dataset_month, stage,
    if(stage = 'bronze' OR (stage = 'silver' AND source_year <= 2018), 1, 2) AS attempt,
    count(*) AS row_count, sum(total_amount) AS total_amount_sum
FROM (SELECT *, unnest(['bronze', 'silver', 'gold']) AS stage FROM trips)
GROUP BY ALL
