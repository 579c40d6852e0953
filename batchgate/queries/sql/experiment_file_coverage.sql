WITH counts AS (
    SELECT batch_id, experiment_id, count(*) AS total, count(*) FILTER (is_complete) AS complete
    FROM resolved GROUP BY ALL
)
SELECT batch_id, experiment_id, m.n_rows IS NOT NULL AS in_manifest, file_name IS NOT NULL AS file_listed,
    coalesce(total, 0) AS n_rows, coalesce(complete, 0) AS n_complete,
    CASE
        WHEN in_manifest AND complete > 0 THEN 'ok'
        WHEN in_manifest AND total > 0 THEN 'all_dropped'
        WHEN in_manifest THEN if(file_listed, 'empty_file', 'no_file')
        WHEN total > 0 THEN 'orphan_file'
        ELSE 'unused_file'
    END AS status
FROM manifest_ids m
FULL JOIN listed_files USING (batch_id, experiment_id)
FULL JOIN counts USING (batch_id, experiment_id)
