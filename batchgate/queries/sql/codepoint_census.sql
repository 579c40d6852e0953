WITH cells AS (
    SELECT column_name, cell FROM manifest_cells
    UNION ALL
    SELECT 'file_name', file_name FROM result_files
    UNION ALL
    SELECT column_name, cell
    FROM result_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (gene_id, log2fc, stat_value))
),
symbols AS (
    SELECT column_name, cell_number, unnest(regexp_extract_all(cell, '[^\x00-\x7F]')) AS symbol
    FROM (SELECT *, row_number() OVER () AS cell_number FROM cells)
)
SELECT column_name, printf('U+%04X', unicode(symbol)) AS codepoint, symbol,
    regexp_full_match(symbol, '[\x{2206}\x{1D6AB}\x{1D6E5}\x{1D71F}\x{1D759}\x{1D793}]') AS is_variant,
    count(*) AS n_occurrences, count(DISTINCT cell_number) AS n_cells
FROM symbols
GROUP BY ALL
