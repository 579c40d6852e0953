WITH RECURSIVE
sources AS (
    FROM stored_cells
    WHERE column_name IN ('doi', 'geo_id') AND cell NOT IN ('', 'NA', 'NaN', 'N/A', 'na', 'n/a', 'NULL', 'null')
),
links AS (SELECT DISTINCT a.row_id AS here, b.row_id AS there FROM sources a JOIN sources b USING (column_name, cell)),
reach (experiment_id, reached) AS (
    SELECT experiment_id, experiment_id FROM experiments
    UNION
    SELECT experiment_id, there FROM reach JOIN links ON here = reached
)
SELECT experiment_id, min(reached) AS study_id, count(DISTINCT reached) AS n_experiments,
    count(DISTINCT cell) FILTER (column_name = 'doi') AS n_papers,
    count(DISTINCT cell) FILTER (column_name = 'geo_id') AS n_deposits
FROM reach LEFT JOIN sources ON row_id = reached
GROUP BY experiment_id
