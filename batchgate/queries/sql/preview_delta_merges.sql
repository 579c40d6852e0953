WITH merging AS (
    SELECT text AS experiment_id, folded AS merged_id,
        coalesce(e.experiment_id > min(e.experiment_id) OVER (PARTITION BY folded), false) AS loses_experiment
    FROM texts LEFT JOIN experiments e ON e.experiment_id = text
    WHERE e.experiment_id IS NOT NULL OR text IN (SELECT experiment_id FROM de_results)
    QUALIFY count(*) OVER (PARTITION BY folded) > 1
),
rivals AS (
    SELECT experiment_id, row_number() OVER by_old_id > 1 AS is_lost,
        (log2fc, stat_value) IS DISTINCT FROM first((log2fc, stat_value)) OVER by_old_id AS is_conflicting
    FROM de_results JOIN merging USING (experiment_id)
    WINDOW by_old_id AS (PARTITION BY merged_id, gene_id ORDER BY experiment_id)
)
SELECT experiment_id, merged_id, count(is_lost) AS n_results, count(*) FILTER (is_lost) AS n_lost,
    count(*) FILTER (is_conflicting) AS n_conflicting, loses_experiment
FROM merging LEFT JOIN rivals USING (experiment_id)
GROUP BY ALL
