SELECT pickup_date,
    count(*) FILTER (service_type = 'yellow') AS yellow_rows, count(*) FILTER (service_type = 'green') AS green_rows,
    count(DISTINCT dataset_month)::INT AS source_months, sum(total_amount) AS total_amount_sum
FROM trips
GROUP BY pickup_date
