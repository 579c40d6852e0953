SELECT batch_id, gene_id, experiment_id, log2fc, stat_value FROM kept
