-- Relations that the other statements share.
WITH RECURSIVE
-- Manifest rows with null for each missing cell.
present_cells AS (
    SELECT batch_id, CASE WHEN COLUMNS(* EXCLUDE batch_id) NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null')
                          THEN COLUMNS(* EXCLUDE batch_id) END
    FROM manifest_rows
),
staged AS (
    SELECT * EXCLUDE (geo_id, date_added), geo_id, date_added AS date_cell,
        CASE
            WHEN date_added IS NULL THEN DATE '2025-01-01'
            WHEN contains(date_added, '0000') THEN NULL
            WHEN regexp_full_match(date_added, '\d{4}-\d\d-\d\d') THEN try_strptime(date_added, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(date_added, '\d\d?/\d\d?/(\d\d|\d{4})')
                THEN try_strptime(regexp_replace(date_added, '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE
        END AS date_added
    FROM present_cells
),
manifest_ids AS (
    SELECT batch_id, experiment_id, count(*) AS n_rows FROM staged WHERE experiment_id IS NOT NULL GROUP BY ALL
),
listed_files AS (
    SELECT *, file_name[:-5] AS experiment_id FROM result_files WHERE regexp_full_match(file_name, '[^/]+\.csv')
),
numbers AS (
    SELECT cell, trim(cell, ' ') AS spelling,
        coalesce(try_cast(spelling AS DOUBLE), if(spelling LIKE '-%', '-inf', 'inf')::DOUBLE) AS number
    FROM (SELECT log2fc AS cell FROM result_rows UNION SELECT stat_value FROM result_rows)
    WHERE cell <> 'NaN' AND regexp_full_match(cell, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *')
),
-- The rows of results files, raw and typed.
typed AS (
    SELECT batch_id, file_name, file_name[:-5] AS experiment_id, modified_at,
        r.gene_id AS gene_cell, r.log2fc AS log2fc_cell, r.stat_value AS stat_cell,
        CASE WHEN r.gene_id NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null') THEN r.gene_id END AS gene_id,
        l.number AS log2fc,
        s.number AS stat_value,
        list_distinct(list_filter(
            [if(l.number IS NULL, r.log2fc, NULL), if(s.number IS NULL, r.stat_value, NULL)],
            lambda text: text NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null')
        )) AS bad_cells
    FROM result_rows r
    LEFT JOIN numbers l ON l.cell = r.log2fc
    LEFT JOIN numbers s ON s.cell = r.stat_value
    WHERE regexp_full_match(file_name, '[^/]+\.csv')
),
resolved AS (
    SELECT typed.*, manifest_ids.n_rows IS NOT NULL AS in_manifest,
        coalesce(isnan(log2fc), true) AS no_log2fc,
        gene_id IS NOT NULL AND NOT no_log2fc AS is_complete
    FROM typed LEFT JOIN manifest_ids USING (batch_id, experiment_id)
),
kept AS (SELECT * FROM resolved WHERE is_complete AND in_manifest),
stored_cells AS (
    UNPIVOT (SELECT experiment_id AS row_id, * EXCLUDE date_added FROM experiments)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE cell
),
manifest_cells AS (
    FROM manifest_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_id)))
),
-- Every text that is ever folded, normalized or spelled out.
texts AS (
    SELECT text,
        regexp_replace(text, '[\x{2206}\x{1D6AB}\x{1D6E5}\x{1D71F}\x{1D759}\x{1D793}]', chr(916), 'g') AS folded,
        folded <> text AS has_variant,
        nfc_normalize(folded) AS match_key,
        array_to_string(
            [c || printf('=U+%04X', unicode(c)) FOR c IN regexp_extract_all(text, '[^\x00-\x7F]')], ' '
        ) AS codepoints,
        if(codepoints = '', '(all ASCII)', codepoints) AS diagnosis
    FROM (
        SELECT cell AS text FROM stored_cells
        UNION SELECT cell FROM manifest_cells
        UNION SELECT experiment_id FROM listed_files
        UNION SELECT file_name[:-5] FROM result_rows
        UNION SELECT experiment_id FROM de_results
    )
),
stems AS (SELECT batch_id, texts.* FROM listed_files JOIN texts ON text = experiment_id),
written_ids AS (
    SELECT DISTINCT batch_id, texts.* FROM manifest_rows JOIN texts ON text = experiment_id WHERE text <> ''
),
stray_stems AS (FROM stems ANTI JOIN written_ids USING (batch_id, match_key)),
stray_ids AS (FROM written_ids ANTI JOIN stems USING (batch_id, match_key)),
log_pieces AS (SELECT DISTINCT ingest_id, unnest(string_split(experiment_ids, ';')) AS experiment_id FROM ingest_log),
stored_counts AS (SELECT experiment_id, count(*) AS n_stored FROM de_results GROUP BY ALL),
offences (batch_id, experiment_id, position, rule, offender, n_rows) AS (
    SELECT batch_id, experiment_id, 1, 'bad_date', date_cell, 1 FROM staged WHERE date_added IS NULL
    UNION ALL
    SELECT batch_id, experiment_id, 2, 'missing_required', coalesce(experiment_id, '<null id>'), 1
    FROM staged WHERE experiment_id || display_label || experiment_class || data_type IS NULL
    UNION ALL
    SELECT batch_id, experiment_id, 3, 'duplicate_id', experiment_id, n_rows FROM manifest_ids WHERE n_rows > 1
    UNION ALL
    SELECT batch_id, experiment_id, 4, 'semicolon_in_id', experiment_id, n_rows
    FROM manifest_ids WHERE contains(experiment_id, ';')
    UNION ALL
    SELECT batch_id, experiment_id, 5, 'already_stored', experiment_id, n_rows
    FROM manifest_ids SEMI JOIN experiments USING (experiment_id)
    UNION ALL
    SELECT batch_id, experiment_id, 6, 'ambiguous_id', experiment_id, n_rows
    FROM manifest_ids JOIN texts ON text = experiment_id
    QUALIFY count(*) OVER (PARTITION BY batch_id, match_key) > 1
    UNION ALL
    SELECT batch_id, experiment_id, 7, 'bad_number', unnest(bad_cells), 1 FROM resolved
    UNION ALL
    SELECT batch_id, experiment_id, 8, 'orphan_file', text || if(codepoints = '', '', ' (' || codepoints || ')'), 1
    FROM resolved JOIN texts ON text = experiment_id WHERE NOT in_manifest
    UNION ALL
    SELECT batch_id, experiment_id, 9, 'no_results', experiment_id, 0
    FROM manifest_ids ANTI JOIN resolved USING (batch_id, experiment_id)
    UNION ALL
    SELECT batch_id, experiment_id, 10, 'no_usable_rows', experiment_id, if(file_name IS NULL, 0, 1)
    FROM manifest_ids ANTI JOIN kept USING (batch_id, experiment_id)
    LEFT JOIN resolved USING (batch_id, experiment_id)
    UNION ALL
    SELECT batch_id, experiment_id, 11, 'duplicate_pair', gene_id || '/' || experiment_id, 1
    FROM kept QUALIFY count(*) OVER (PARTITION BY batch_id, experiment_id, gene_id) > 1
    UNION ALL
    SELECT batch_id, experiment_id, 12, 'unknown_gene', gene_id, 1 FROM kept ANTI JOIN genes USING (gene_id)
),
violations AS (SELECT batch_id, position, rule, offender, sum(n_rows)::BIGINT AS n_rows FROM offences GROUP BY ALL),
-- Each batch judged alone, with its place in the order of arrival.
judged AS (
    SELECT batches.*, min(position) AS position, arg_min(rule, position) AS rule,
        count(DISTINCT position) AS n_rules_broken,
        row_number() OVER (ORDER BY received_at, batch_id) AS turn
    FROM batches LEFT JOIN offences USING (batch_id)
    GROUP BY batch_id, sender, received_at
),
-- Batches that share an id with an earlier one that is sound by itself.
rivals AS (
    SELECT DISTINCT late.batch_id, late.turn, early.batch_id AS rival, early.turn AS rival_turn
    FROM (judged JOIN manifest_ids USING (batch_id)) late
    JOIN (judged JOIN manifest_ids USING (batch_id)) early USING (experiment_id)
    WHERE early.turn < late.turn AND early.rule IS NULL
),
contested AS (
    SELECT batch_id, list(rival) AS rivals, row_number() OVER (ORDER BY turn) AS step
    FROM rivals GROUP BY batch_id, turn
),
refusals (step, refused) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT contested.step, if(list_has_all(refused, rivals), refused, list_append(refused, batch_id))
    FROM refusals JOIN contested ON contested.step = refusals.step + 1
),
-- Each batch judged after all earlier ones.
in_line AS (
    SELECT batch_id, turn, blocked_by,
        CASE WHEN blocked_by IS NOT NULL AND coalesce(position, 5) >= 5 THEN 'already_stored'
             ELSE coalesce(rule, 'accepted') END AS outcome
    FROM judged LEFT JOIN (
        SELECT batch_id, arg_min(rival, rival_turn) AS blocked_by FROM rivals
        WHERE rival NOT IN (SELECT unnest(arg_max(refused, step)) FROM refusals) GROUP BY ALL
    ) USING (batch_id)
),
new_log AS (
    SELECT (SELECT coalesce(max(ingest_id), 0) FROM ingest_log) + row_number() OVER (ORDER BY turn) AS ingest_id,
        batch_id,
        (SELECT count(*) FROM staged s WHERE s.batch_id = b.batch_id) AS n_experiments,
        (SELECT count(*) FROM kept k WHERE k.batch_id = b.batch_id) AS n_results,
        (SELECT count(*) FROM resolved r WHERE r.batch_id = b.batch_id AND NOT is_complete) AS n_results_dropped,
        (SELECT string_agg(experiment_id, ';' ORDER BY experiment_id) FROM staged s WHERE s.batch_id = b.batch_id)
            AS experiment_ids
    FROM in_line b WHERE outcome = 'accepted'
)
