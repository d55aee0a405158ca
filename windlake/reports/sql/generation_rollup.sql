SELECT CASE grouping(p.projeto, p.nom_conjuntousina, p.ceg)
        WHEN 0 THEN 'plant' WHEN 1 THEN 'complex' WHEN 3 THEN 'project' ELSE 'portfolio'
    END AS grain,
    ano_mes, p.projeto, p.nom_conjuntousina, p.ceg, count(*) AS n_facts,
    sum(val_geracaoverificada) / 2 AS verified_mwh, sum(val_geracaoestimada) / 2 AS estimated_mwh
FROM generation_facts f JOIN dim_spe p ON f.ceg = p.ceg
GROUP BY ano_mes, ROLLUP (p.projeto, p.nom_conjuntousina, p.ceg)
