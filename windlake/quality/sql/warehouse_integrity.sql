WITH sizes AS (
    SELECT count(DISTINCT data_hora) AS n_times, count(DISTINCT ceg) AS n_plants,
        count(*) AS n_generation, count(*) - count(DISTINCT (data_hora, ceg)) AS surplus_generation,
        (SELECT count(*) FROM dim_conjunto) AS n_complexes,
        (SELECT count(*) FROM restriction_facts) AS n_restrictions,
        (SELECT count(*) - count(DISTINCT (data_hora, nom_conjuntousina)) FROM restriction_facts)
            AS surplus_restrictions
    FROM generation_facts
),
findings (table_name, key_kind, key_columns, n_rows, n_violations) AS (
    SELECT 'dim_tempo', 'unique', 'id_tempo', n_times, 0 FROM sizes
    UNION ALL SELECT 'dim_conjunto', 'unique', unnest(['id_conjunto', 'nom_conjuntousina']),
        n_complexes, 0 FROM sizes
    UNION ALL SELECT 'dim_spe', 'unique', unnest(['id_spe', 'ceg']), n_plants, 0 FROM sizes
    UNION ALL SELECT 'dim_spe', 'foreign', 'fk_conjunto', n_plants, 0 FROM sizes
    UNION ALL SELECT 'fato_geracao_spe', 'unique', 'fk_tempo, fk_spe',
        n_generation, surplus_generation FROM sizes
    UNION ALL SELECT 'fato_geracao_spe', 'foreign', unnest(['fk_tempo', 'fk_spe']),
        n_generation, 0 FROM sizes
    UNION ALL SELECT 'facto_restricao_conjunto', 'unique', 'fk_tempo, fk_conjunto',
        n_restrictions, surplus_restrictions FROM sizes
    UNION ALL SELECT 'facto_restricao_conjunto', 'foreign', unnest(['fk_tempo', 'fk_conjunto']),
        n_restrictions, 0 FROM sizes
)
SELECT *, n_violations = 0 AS passed FROM findings
