WITH sightings AS (
    SELECT core, din_instante, min(name_key) AS name_key FROM raw_plants
    WHERE core IS NOT NULL AND din_instante IS NOT NULL AND name_key <> '' GROUP BY ALL
),
moves AS (
    SELECT * FROM sightings
    QUALIFY name_key IS DISTINCT FROM lag(name_key) OVER (PARTITION BY core ORDER BY din_instante)
)
SELECT core, (row_number() OVER plant)::INT AS version_no, name_key,
    din_instante AS valid_from, lead(din_instante) OVER plant AS valid_to
FROM moves WINDOW plant AS (PARTITION BY core ORDER BY din_instante)
