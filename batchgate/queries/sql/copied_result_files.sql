WITH sent AS (
    SELECT batch_id, experiment_id AS file_experiment_id, list((gene_id, log2fc) ORDER BY gene_id, log2fc) AS pairs
    FROM (SELECT DISTINCT batch_id, experiment_id, gene_id, log2fc FROM resolved WHERE is_complete)
    GROUP BY ALL
),
held AS (
    SELECT experiment_id AS stored_id, list((gene_id, log2fc) ORDER BY gene_id, log2fc) AS pairs
    FROM de_results GROUP BY ALL
)
SELECT batch_id, file_experiment_id, stored_id, len(pairs) AS n_pairs
FROM sent JOIN held USING (pairs)
WHERE file_experiment_id <> stored_id
