WITH corrections AS (
    SELECT gene_id, experiment_id, log2fc, stat_value, batch_id, received_at
    FROM (FROM kept QUALIFY count(*) OVER (PARTITION BY batch_id, experiment_id, gene_id) = 1)
    JOIN batches USING (batch_id)
    SEMI JOIN experiments USING (experiment_id)
    SEMI JOIN genes USING (gene_id)
    WHERE len(bad_cells) = 0
)
SELECT gene_id, experiment_id, log2fc, stat_value, batch_id AS source_batch_id
FROM (FROM corrections UNION ALL BY NAME FROM de_results)
QUALIFY row_number() OVER (PARTITION BY gene_id, experiment_id ORDER BY received_at DESC NULLS LAST, batch_id DESC) = 1
