SELECT year(data_hora)::INT AS ano, month(data_hora)::INT AS mes, day(data_hora)::INT AS dia,
    sum(val_geracaoverificada) AS geracao_total_mw
FROM generation_facts
WHERE projeto = 'ZEF' AND data_hora BETWEEN '2026-02-01' AND '2026-03-02' GROUP BY ALL
