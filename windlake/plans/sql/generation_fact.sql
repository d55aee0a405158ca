SELECT fk_tempo, id_spe AS fk_spe, ceg,
    val_ventoverificado, val_geracaoestimada, val_geracaoverificada
FROM generation_facts JOIN dim_spe USING (ceg)
