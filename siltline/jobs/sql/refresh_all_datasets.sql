SELECT wave, dataset, table_name, row_count
FROM layer_sizes
WHERE by_wave
