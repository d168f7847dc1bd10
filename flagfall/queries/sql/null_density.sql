SELECT service, dataset, "year", "month", records AS rows_count, columns_count, cells AS cells_count,
    null_cells, cells AS total_cells, null_pct
FROM dataset_nulls
