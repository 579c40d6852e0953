SELECT batch_id, experiment_id, gene_id, count(*) AS n_rows, count(DISTINCT (log2fc, stat_value)) AS n_versions,
    min(log2fc) AS min_log2fc, max(log2fc) AS max_log2fc
FROM kept
GROUP BY ALL
HAVING count(*) > 1
