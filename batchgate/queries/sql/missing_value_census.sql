WITH cells AS (
    SELECT batch_id, column_name, cell FROM manifest_cells
    UNION ALL
    SELECT batch_id, column_name, cell
    FROM result_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (gene_id, log2fc, stat_value))
    WHERE regexp_full_match(file_name, '[^/]+\.csv')
)
SELECT column_name,
    CASE
        WHEN cell IS NULL THEN '(absent)'
        WHEN cell = '' THEN '(empty)'
        WHEN cell IN ('NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null') THEN cell
        WHEN lower(trim(cell, ' ')) IN ('', 'na', 'nan', 'n/a', 'null', 'none') THEN '(near miss)'
        ELSE '(value)'
    END AS form,
    count(*) AS n_cells, count(DISTINCT batch_id) AS n_batches
FROM cells
GROUP BY ALL
