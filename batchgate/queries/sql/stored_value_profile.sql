SELECT experiment_id, count(log2fc) AS n_results, count(log2fc) - count(finite) AS n_not_finite,
    count(log2fc) FILTER (coalesce(isnan(stat_value), true)) AS n_without_stat,
    count(*) FILTER (finite < 0) AS n_negative,
    min(finite) AS min_log2fc,
    list(finite ORDER BY finite NULLS LAST)[(count(finite) + 1) // 2] AS median_log2fc,
    max(finite) AS max_log2fc,
    stddev_samp(finite) AS stddev_log2fc
FROM experiments
LEFT JOIN (SELECT *, if(isfinite(log2fc), log2fc, NULL) AS finite FROM de_results) USING (experiment_id)
GROUP BY experiment_id
