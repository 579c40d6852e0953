SELECT row_id AS experiment_id, column_name, codepoints, has_variant, nfc_normalize(cell) = cell AS is_nfc
FROM stored_cells JOIN texts ON text = cell
WHERE codepoints <> ''
