SELECT count(*) FILTER (is_experiment) AS experiments_total,
    count(*) FILTER (is_experiment AND has_variant) AS experiments_needing_fix,
    count(*) FILTER (NOT is_experiment AND has_variant) AS de_results_rows_affected
FROM (
    SELECT experiment_id, true AS is_experiment FROM experiments
    UNION ALL SELECT experiment_id, false FROM de_results
)
JOIN texts ON text = experiment_id
