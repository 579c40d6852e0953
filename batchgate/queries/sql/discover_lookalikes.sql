WITH pairs AS (
    SELECT batch_id, f.match_key AS a, i.match_key AS b,
        [n FOR n IN generate_series(1, length(f.match_key)) IF f.match_key[n] <> i.match_key[n]] AS places
    FROM stray_stems f JOIN stray_ids i USING (batch_id)
    WHERE length(f.match_key) = length(i.match_key)
)
SELECT printf('U+%04X', unicode(a[places[1]])) AS file_codepoint,
    printf('U+%04X', unicode(b[places[1]])) AS manifest_codepoint,
    count(*) AS n_pairs, count(DISTINCT batch_id) AS n_batches
FROM pairs
WHERE len(places) = 1
GROUP BY ALL
