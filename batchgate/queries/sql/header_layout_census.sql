SELECT array_to_string(header_list, ',') AS header, len(header_list)::INTEGER AS n_columns,
    count(*) AS n_files, count(DISTINCT batch_id) AS n_batches,
    coalesce(list_position(header_list, 'gene_id'), 0) AS gene_id_position,
    coalesce(list_position(header_list, 'log2fc'), 0) AS log2fc_position,
    coalesce(list_position(header_list, 'stat_value'), 0) AS stat_value_position,
    len([n FOR n IN header_list IF n NOT IN ('gene_id', 'log2fc', 'stat_value')])::INTEGER AS n_ignored,
    make_timestamp(epoch_us(min(modified_at))) AS first_seen, make_timestamp(epoch_us(max(modified_at))) AS last_seen
FROM (SELECT *, [coalesce(n, '') FOR n IN coalesce(header_names, [])] AS header_list FROM listed_files)
GROUP BY header_list
