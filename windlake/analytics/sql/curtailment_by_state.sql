SELECT nom_estado, ano_mes, sum(val_geracaoreferencia) / 2 AS reference_mwh,
    sum(if(cod_razaorestricao = 'ENE', val_geracaolimitada, 0)) / 2 AS ene_mwh,
    sum(if(cod_razaorestricao = 'CNF', val_geracaolimitada, 0)) / 2 AS cnf_mwh,
    sum(if(cod_razaorestricao = 'REL', val_geracaolimitada, 0)) / 2 AS rel_mwh,
    sum(if(cod_razaorestricao NOT IN ('ENE', 'CNF', 'REL'), val_geracaolimitada, 0)) / 2
        AS other_mwh,
    100 * count(cod_razaorestricao) / count(*) AS restricted_pct
FROM clean_complexes WHERE din_instante IS NOT NULL GROUP BY ALL
