SELECT batch_id, experiment_id, coalesce(arg_min(rule, position), 'sound') AS verdict, coalesce(n_kept, 0) AS n_kept
FROM manifest_ids
LEFT JOIN offences USING (batch_id, experiment_id)
LEFT JOIN (SELECT batch_id, experiment_id, count(*) AS n_kept FROM kept GROUP BY ALL) USING (batch_id, experiment_id)
GROUP BY ALL
