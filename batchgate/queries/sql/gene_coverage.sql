WITH offered AS (SELECT DISTINCT gene_id, experiment_id FROM kept ANTI JOIN experiments USING (experiment_id)),
counts AS (
    SELECT gene_id, gene_name,
        (SELECT count(*) FROM de_results WHERE gene_id = g.gene_id) AS n_stored,
        (SELECT count(*) FROM offered WHERE gene_id = g.gene_id) AS n_waiting
    FROM genes g
)
SELECT *, n_stored / (SELECT nullif(count(*), 0) FROM stored_counts) AS stored_share FROM counts
