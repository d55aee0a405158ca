SELECT cod_razaorestricao, count(*) / 2 AS horas_restricao,
    sum(val_geracaolimitada) / 2 AS energia_mwh_perdida
FROM restriction_facts WHERE cod_razaorestricao IS NOT NULL GROUP BY ALL
