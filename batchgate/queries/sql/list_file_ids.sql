SELECT upload_id, file_path[9:-5] AS experiment_id
FROM upload_files
WHERE regexp_full_match(file_path, 'results/[^/]+\.csv')
