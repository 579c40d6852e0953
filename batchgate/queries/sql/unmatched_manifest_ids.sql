SELECT batch_id, text AS csv_id, diagnosis AS csv_codepoints
FROM written_ids ANTI JOIN stems USING (batch_id, text)
