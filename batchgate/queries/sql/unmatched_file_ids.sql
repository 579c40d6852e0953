SELECT batch_id, text AS filename_id, diagnosis AS filename_codepoints,
    EXISTS (FROM written_ids w WHERE (w.batch_id, w.match_key) = (stems.batch_id, stems.match_key))
        AS matches_after_normalization
FROM stems ANTI JOIN written_ids USING (batch_id, text)
