WITH RECURSIVE
claims AS (
    SELECT batch_id, match_key FROM manifest_ids JOIN batches USING (batch_id) JOIN texts ON text = experiment_id
),
links AS (SELECT DISTINCT a.batch_id AS here, b.batch_id AS there FROM claims a JOIN claims b USING (match_key)),
reach (batch_id, reached) AS (
    SELECT batch_id, batch_id FROM batches
    UNION
    SELECT batch_id, there FROM reach JOIN links ON here = reached
)
SELECT batch_id, group_id, group_size, row_number() OVER (PARTITION BY group_id ORDER BY received_at, batch_id) AS turn
FROM (SELECT batch_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
JOIN batches USING (batch_id)
