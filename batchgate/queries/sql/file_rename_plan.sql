WITH files AS (SELECT *, count(*) OVER (PARTITION BY batch_id, match_key) AS n_files FROM stems)
SELECT batch_id, f.text || '.csv' AS file_name,
    CASE WHEN count(*) > 1 THEN 'ambiguous' WHEN n_files > 1 THEN 'clash' ELSE 'rename' END AS action,
    if(action = 'rename', min(w.text) || '.csv', NULL) AS new_file_name
FROM files f JOIN written_ids w USING (batch_id, match_key)
GROUP BY batch_id, f.text, n_files
HAVING bool_and(f.text <> w.text)
