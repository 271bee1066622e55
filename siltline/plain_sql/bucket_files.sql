-- Every listed file, with the dataset that it belongs to, if any.
SELECT file_id, file_path AS file_name, modified_at, wave,
       nullif(regexp_extract(file_path, '(?s)^user_activity/(user_events|checkouts|user_profiles)/.*[.]csv$', 1), '')
           AS dataset
FROM landing_files
