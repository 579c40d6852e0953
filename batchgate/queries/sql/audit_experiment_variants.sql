SELECT experiment_id, strain, genetic_background, display_label, codepoints AS experiment_id_codepoints
FROM experiments JOIN texts ON text = experiment_id
WHERE experiment_id IN (
    SELECT row_id FROM stored_cells JOIN texts ON text = cell
    WHERE has_variant AND column_name IN (
        'experiment_id', 'display_label', 'strain', 'genetic_background', 'treatment', 'ref_strain', 'ref_treatment'
    )
)
