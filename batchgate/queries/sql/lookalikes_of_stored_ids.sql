SELECT batch_id, sent.text AS experiment_id, held.text AS stored_id, sent.codepoints,
    held.codepoints AS stored_codepoints
FROM (manifest_ids JOIN texts ON text = experiment_id) sent
JOIN (experiments JOIN texts ON text = experiment_id) held USING (match_key)
WHERE sent.text <> held.text
