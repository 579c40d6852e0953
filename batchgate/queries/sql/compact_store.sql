WITH all_results AS (
    FROM de_results
    UNION ALL SELECT gene_id, experiment_id, log2fc, stat_value FROM kept SEMI JOIN new_log USING (batch_id)
),
all_dates AS (
    SELECT experiment_id, date_added FROM experiments
    UNION ALL SELECT experiment_id, date_added FROM staged SEMI JOIN new_log USING (batch_id)
),
all_pieces AS (FROM log_pieces UNION ALL SELECT ingest_id, unnest(string_split(experiment_ids, ';')) FROM new_log)
SELECT gene_id, experiment_id, log2fc, stat_value, ingest_id, date_added
FROM all_results
LEFT JOIN (SELECT experiment_id, max(ingest_id) AS ingest_id FROM all_pieces GROUP BY ALL) USING (experiment_id)
LEFT JOIN all_dates USING (experiment_id)
