WITH per_plant AS (
    SELECT name_key, din_instante, ceg, max(val_geracaoestimada) AS mw
    FROM raw_plants WHERE ceg IS NOT NULL GROUP BY ALL
),
estimated AS (SELECT name_key, din_instante, sum(mw) AS plants_mw FROM per_plant GROUP BY ALL),
reported AS (
    SELECT name_key, din_instante, reading_date, max(val_geracaoreferencia) AS complex_mw
    FROM raw_complexes GROUP BY ALL
)
SELECT name_key, reading_date, count(*) AS n_instants,
    sum(plants_mw) / 2 AS plants_mwh, sum(complex_mw) / 2 AS reference_mwh,
    sum(plants_mw) / nullif(sum(complex_mw), 0) AS ratio
FROM estimated JOIN reported USING (name_key, din_instante)
WHERE plants_mw IS NOT NULL AND complex_mw IS NOT NULL GROUP BY ALL
