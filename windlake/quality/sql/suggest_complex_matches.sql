WITH known AS (SELECT DISTINCT name_key AS suggested_key FROM raw_plants WHERE name_key <> ''),
orphans AS (
    SELECT name_key, count(*) AS n_rows FROM raw_complexes
    WHERE name_key <> '' AND name_key NOT IN (SELECT suggested_key FROM known) GROUP BY ALL
)
SELECT name_key, n_rows, suggested_key, levenshtein(name_key, suggested_key)::INT AS edit_distance
FROM orphans LEFT JOIN known ON levenshtein(name_key, suggested_key) <= 2
QUALIFY 1 = row_number() OVER (PARTITION BY name_key ORDER BY edit_distance, suggested_key)
