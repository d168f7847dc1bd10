SELECT lake_root, service, column_name, dataset_month, dtype FROM type_grid
