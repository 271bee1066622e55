SELECT dataset, table_name, row_count
FROM layer_sizes
WHERE NOT by_wave AND wave = (SELECT max(wave) FROM landing_files)
