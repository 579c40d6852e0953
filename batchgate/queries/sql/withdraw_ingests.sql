WITH listed AS (FROM log_pieces WHERE experiment_id <> ''),
sound AS (
    SELECT ingest_id
    FROM ingest_log LEFT JOIN listed USING (ingest_id)
    LEFT JOIN experiments USING (experiment_id) LEFT JOIN stored_counts USING (experiment_id)
    GROUP BY ingest_id, n_experiments, n_results
    HAVING n_experiments = count(listed.experiment_id) AND n_experiments = count(date_added)
        AND n_results = coalesce(sum(n_stored), 0)
),
staying AS (SELECT experiment_id, max(ingest_id) AS ingest_id FROM listed JOIN sound USING (ingest_id) GROUP BY ALL)
SELECT experiment_id, date_added IS NOT NULL AS in_experiments, coalesce(n_stored, 0) AS n_results, ingest_id
FROM experiments FULL JOIN stored_counts USING (experiment_id) FULL JOIN staying USING (experiment_id)
WHERE ingest_id IS NOT NULL OR experiment_id NOT IN (SELECT experiment_id FROM listed)
