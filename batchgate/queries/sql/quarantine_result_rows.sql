SELECT batch_id, file_name, gene_cell AS gene_id, log2fc_cell AS log2fc, stat_cell AS stat_value,
    CASE
        WHEN len(bad_cells) > 0 THEN 'bad_number'
        WHEN NOT in_manifest THEN 'orphan_file'
        WHEN r.gene_id IS NULL THEN 'missing_gene_id'
        WHEN no_log2fc THEN 'missing_log2fc'
        WHEN count(*) FILTER (is_complete) OVER (PARTITION BY batch_id, file_name, r.gene_id) > 1
            THEN 'duplicate_pair'
        WHEN r.gene_id NOT IN (SELECT genes.gene_id FROM genes) THEN 'unknown_gene'
    END AS reason
FROM resolved r
QUALIFY reason IS NOT NULL
