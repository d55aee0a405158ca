SELECT cod_razaorestricao, count(*) / 2 AS horas_restricao,
    sum(val_geracaolimitada) / 2 AS energia_mwh_perdida
FROM project_restriction_facts
WHERE projeto = 'ZEF' AND cod_razaorestricao IS NOT NULL
    AND data_hora BETWEEN '2026-02-01' AND '2026-03-02'
GROUP BY ALL
