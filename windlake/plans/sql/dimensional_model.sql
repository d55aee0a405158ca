SELECT data_hora, ceg, p.projeto, c.nom_conjuntousina, c.nom_estado, c.id_subsistema,
    val_ventoverificado, val_geracaoestimada, val_geracaoverificada
FROM generation_facts JOIN dim_spe p USING (ceg) JOIN dim_conjunto c ON fk_conjunto = id_conjunto
