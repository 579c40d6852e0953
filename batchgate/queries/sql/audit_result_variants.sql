SELECT experiment_id, n_stored AS n_rows, codepoints
FROM stored_counts JOIN texts ON text = experiment_id
WHERE has_variant
