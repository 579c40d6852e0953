SELECT gene_id, experiment_id, log2fc, stat_value, ingest_id, date_added
FROM de_results
JOIN experiments USING (experiment_id)
JOIN (SELECT experiment_id, max(ingest_id) AS ingest_id FROM log_pieces GROUP BY ALL) USING (experiment_id)
