-- The built-in distance counts bytes, so each pair's characters are first renamed to single bytes.
WITH pairs AS (
    SELECT batch_id, f.text, i.text AS suggested_id,
        string_split(f.match_key, '') AS a, string_split(i.match_key, '') AS b, list_distinct(a || b) AS alphabet
    FROM stray_stems f JOIN stray_ids i USING (batch_id)
),
measured AS (
    SELECT batch_id, text, suggested_id,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')
        )::INTEGER AS distance
    FROM pairs
)
SELECT batch_id, text AS filename_id, suggested_id, distance
FROM stray_stems LEFT JOIN (FROM measured WHERE distance <= 3) USING (batch_id, text)
QUALIFY row_number() OVER (PARTITION BY batch_id, text ORDER BY distance, suggested_id) = 1
