SELECT dataset, column_name, ordinal, data_type, sampled_values
FROM sampled_columns
