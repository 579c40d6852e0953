SELECT batch_id, r.experiment_id AS file_experiment_id, if(in_manifest, r.experiment_id, NULL) AS experiment_id,
    gene_id, log2fc, stat_value, len(bad_cells) > 0 AS unreadable
FROM resolved r
