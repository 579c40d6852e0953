WITH signatures AS (
    SELECT treatment, gene_id, avg(log2fc) AS usual
    FROM de_results JOIN experiments USING (experiment_id) WHERE isfinite(log2fc) GROUP BY ALL
)
SELECT batch_id, experiment_id, treatment, count(*) AS n_points,
    if(count(DISTINCT log2fc) > 1 AND count(DISTINCT usual) > 1, corr(log2fc, usual), NULL) AS correlation,
    coalesce(correlation < -0.5, false) AS likely_swapped
FROM kept
JOIN (SELECT batch_id, experiment_id, min(treatment) AS treatment FROM staged GROUP BY ALL)
    USING (batch_id, experiment_id)
JOIN signatures USING (treatment, gene_id)
WHERE isfinite(log2fc)
GROUP BY batch_id, experiment_id, treatment
HAVING count(*) >= 10
