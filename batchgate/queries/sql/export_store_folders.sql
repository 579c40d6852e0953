SELECT experiment_id,
    (SELECT max(ingest_id) FROM log_pieces p WHERE p.experiment_id = e.experiment_id) AS ingest_id,
    CASE WHEN notes NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null') THEN notes END AS notes,
    date_added, count(log2fc) AS n_rows,
    min(log2fc) FILTER (NOT isnan(log2fc)) AS min_log2fc, max(log2fc) FILTER (NOT isnan(log2fc)) AS max_log2fc
FROM experiments e LEFT JOIN de_results USING (experiment_id)
WHERE experiment_id NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null')
    AND strlen(experiment_id) <= 251 AND NOT contains(experiment_id, '/') AND NOT contains(experiment_id, chr(0))
GROUP BY e.experiment_id, e.notes, date_added
