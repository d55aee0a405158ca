SELECT nom_usina, nom_estado, din_instante, val_geracaolimitada, val_geracaoreferencia,
    cod_razaorestricao
FROM clean_complexes c SEMI JOIN portfolio p ON c.name_key IS NOT DISTINCT FROM p.name_key
