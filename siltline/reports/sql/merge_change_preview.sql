SELECT id, event_type, event_date,
       CASE WHEN NOT matched THEN 'insert' WHEN differing != '' THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN matched THEN differing ELSE '' END AS changed_columns,
       nulled_columns
FROM merge_changes
