SELECT ingest_id, count(listed.experiment_id) AS n_listed, count(date_added) AS n_found,
    coalesce(sum(n_stored), 0)::BIGINT AS n_stored_results,
    n_results - n_stored_results AS results_gap,
    n_experiments = n_listed AND n_listed = n_found AND results_gap = 0 AS consistent
FROM ingest_log
LEFT JOIN (FROM log_pieces WHERE experiment_id <> '') listed USING (ingest_id)
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN stored_counts USING (experiment_id)
GROUP BY ingest_id, n_experiments, n_results
