SELECT batch_id, experiment_id AS experiment, count(*) AS rows_dropped,
    count(*) - count(gene_id) AS missing_gene_id, count(*) FILTER (no_log2fc) AS missing_log2fc
FROM resolved
WHERE NOT (is_complete AND in_manifest)
GROUP BY ALL
