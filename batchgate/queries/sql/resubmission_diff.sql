WITH resent AS (SELECT batch_id, experiment_id FROM manifest_ids SEMI JOIN experiments USING (experiment_id)),
compared AS (
    SELECT batch_id, experiment_id,
        CASE
            WHEN count(held.log2fc) = 0 THEN 'added'
            WHEN count(sent.log2fc) = 0 THEN 'removed'
            WHEN bool_or(sent.log2fc <> held.log2fc OR sent.stat_value IS DISTINCT FROM held.stat_value) THEN 'changed'
            ELSE 'same'
        END AS fate
    FROM kept sent
    FULL JOIN (resent JOIN de_results USING (experiment_id)) held USING (batch_id, experiment_id, gene_id)
    GROUP BY batch_id, experiment_id, gene_id
)
SELECT batch_id, experiment_id,
    count(*) FILTER (fate = 'added') AS n_added, count(*) FILTER (fate = 'removed') AS n_removed,
    count(*) FILTER (fate = 'changed') AS n_changed, count(*) FILTER (fate = 'same') AS n_same
FROM resent LEFT JOIN compared USING (batch_id, experiment_id)
GROUP BY ALL
