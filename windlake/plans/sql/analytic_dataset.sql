SELECT ceg, nom_conjuntousina, id_subsistema, din_instante, val_ventoverificado,
    flg_dadoventoinvalido, val_geracaoestimada, val_geracaoverificada, projeto, nom_estado,
    val_geracaolimitada, val_geracaoreferencia, cod_razaorestricao, ano_mes
FROM analytic
