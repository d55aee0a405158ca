SELECT year(data_hora)::INT AS ano, month(data_hora)::INT AS mes,
    sum(val_geracaoverificada) AS geracao_total_mw
FROM generation_facts WHERE projeto = 'ZEF' GROUP BY ALL
