SELECT nom_usina, nom_estado, din_instante, val_geracaolimitada, val_geracaoreferencia,
    cod_razaorestricao
FROM clean_complexes
