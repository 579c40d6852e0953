WITH unknown_genes AS (
    SELECT gene_id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
        regexp_replace(trim(gene_id, ' '), '\.\d+$', '') AS rest
    FROM kept ANTI JOIN genes USING (gene_id)
    GROUP BY gene_id
)
SELECT gene_id, n_rows, n_batches, count(DISTINCT candidate) AS n_candidates,
    if(n_candidates = 1, min(candidate), NULL) AS suggested_gene_id
FROM unknown_genes
LEFT JOIN (SELECT gene_id AS candidate, unnest([gene_id, gene_name]) AS known_as FROM genes)
    ON translate(rest, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(known_as, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY gene_id, n_rows, n_batches
