SELECT gene_id, folded AS experiment_id, log2fc, stat_value
FROM de_results JOIN texts ON text = de_results.experiment_id
QUALIFY row_number() OVER (PARTITION BY gene_id, folded ORDER BY text) = 1
