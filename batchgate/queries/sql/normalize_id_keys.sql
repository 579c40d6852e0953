SELECT text AS experiment_id, match_key AS normalized_key, has_variant,
    count(*) OVER (PARTITION BY match_key) AS n_spellings
FROM texts
WHERE text IN (
    SELECT text FROM written_ids
    UNION SELECT text FROM stems
    UNION SELECT experiment_id FROM experiments
    UNION SELECT experiment_id FROM de_results
)
