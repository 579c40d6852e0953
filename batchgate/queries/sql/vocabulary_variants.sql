WITH spellings AS (
    SELECT column_name, cell AS spelling,
        regexp_replace(
            trim(translate(match_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g'
        ) AS term_key,
        count(*) AS n_cells
    FROM (SELECT column_name, cell FROM stored_cells UNION ALL SELECT column_name, cell FROM manifest_cells)
    JOIN texts ON text = cell
    WHERE cell NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null') AND column_name IN (
        'experiment_class', 'data_type', 'strain', 'genetic_background', 'treatment',
        'growth_phase', 'media', 'ref_strain', 'ref_treatment', 'ref_growth_phase', 'ref_media',
        'stat_method', 'lab_group'
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, term_key ORDER BY n_cells DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, term_key) > 1
