SELECT 'detalhamento_consolidado' AS table_name, count(*) AS n_rows,
    coalesce(sum(val_geracaoverificada), 0) AS total_mw FROM clean_plants
UNION ALL SELECT 'usinas_consolidado', count(*), coalesce(sum(val_geracaolimitada), 0)
    FROM clean_complexes
UNION ALL SELECT 'detalhamento_final', count(*), coalesce(sum(val_geracaoverificada), 0)
    FROM portfolio
UNION ALL SELECT 'usinas_final', count(*), coalesce(sum(val_geracaolimitada), 0)
    FROM clean_complexes c SEMI JOIN portfolio p ON c.name_key IS NOT DISTINCT FROM p.name_key
UNION ALL SELECT 'dataset_analitico', count(*), coalesce(sum(val_geracaoverificada), 0)
    FROM analytic
UNION ALL SELECT 'dim_tempo', count(DISTINCT data_hora), NULL FROM generation_facts
UNION ALL SELECT 'dim_conjunto', count(*), NULL FROM dim_conjunto
UNION ALL SELECT 'dim_spe', count(*), NULL FROM dim_spe
UNION ALL SELECT 'fato_geracao_spe', count(*), coalesce(sum(val_geracaoverificada), 0)
    FROM generation_facts
UNION ALL SELECT 'facto_restricao_conjunto', count(*), coalesce(sum(val_geracaolimitada), 0)
    FROM restriction_facts
