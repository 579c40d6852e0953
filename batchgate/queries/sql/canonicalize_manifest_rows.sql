SELECT batch_id,
    regexp_replace(
        COLUMNS(* EXCLUDE batch_id), '[\x{2206}\x{1D6AB}\x{1D6E5}\x{1D71F}\x{1D759}\x{1D793}]', chr(916), 'g'
    ),
    len(regexp_extract_all(concat(*COLUMNS(*)), '[\x{2206}\x{1D6AB}\x{1D6E5}\x{1D71F}\x{1D759}\x{1D793}]'))
        AS n_replaced
FROM manifest_rows
