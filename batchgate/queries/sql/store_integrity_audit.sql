WITH listed AS (SELECT experiment_id, count(*) AS n_logged FROM log_pieces WHERE experiment_id <> '' GROUP BY ALL),
findings (finding, experiment_id) AS (
    SELECT 'results_without_experiment', experiment_id FROM stored_counts ANTI JOIN experiments USING (experiment_id)
    UNION ALL
    SELECT 'experiment_without_results', experiment_id FROM experiments ANTI JOIN de_results USING (experiment_id)
    UNION ALL
    SELECT 'unlogged_experiment', experiment_id FROM experiments ANTI JOIN listed USING (experiment_id)
    UNION ALL
    SELECT 'logged_not_stored', experiment_id FROM listed ANTI JOIN experiments USING (experiment_id)
    UNION ALL
    SELECT 'logged_twice', experiment_id FROM listed WHERE n_logged > 1
    UNION ALL
    SELECT 'ambiguous_id', experiment_id FROM experiments JOIN texts ON text = experiment_id
    QUALIFY count(*) OVER (PARTITION BY match_key) > 1
)
SELECT finding, experiment_id AS offender, coalesce(n_stored, 0) AS n_results
FROM findings LEFT JOIN stored_counts USING (experiment_id)
UNION ALL
SELECT 'unknown_gene', gene_id, count(*) FROM de_results ANTI JOIN genes USING (gene_id) GROUP BY gene_id
