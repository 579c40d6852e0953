SELECT batch_id,
    (SELECT count(*) FROM stems WHERE batch_id = b.batch_id) AS results_files,
    (SELECT count(DISTINCT coalesce(experiment_id, '')) FROM manifest_rows WHERE batch_id = b.batch_id)
        AS experiments_rows,
    (SELECT count(*) FROM stems SEMI JOIN written_ids USING (batch_id, text) WHERE batch_id = b.batch_id)
        AS matched_raw,
    (SELECT count(*) FROM stems SEMI JOIN written_ids USING (batch_id, match_key) WHERE batch_id = b.batch_id)
        AS matched_normalized
FROM batches b
