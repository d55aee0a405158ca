SELECT nom_estado, isodow(din_instante)::INT AS day_of_week, hour(din_instante)::INT AS hora,
    count(*) AS n_rows, count(cod_razaorestricao) AS n_restricted,
    100 * count(cod_razaorestricao) / count(*) AS restricted_pct,
    sum(if(cod_razaorestricao IS NULL, 0, val_geracaolimitada)) / 2 AS energia_mwh_perdida
FROM clean_complexes WHERE din_instante IS NOT NULL GROUP BY ALL
