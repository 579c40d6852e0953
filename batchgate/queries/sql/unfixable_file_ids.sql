SELECT batch_id, text AS filename_id, diagnosis AS filename_codepoints FROM stray_stems
