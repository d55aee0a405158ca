SELECT fk_tempo, id_conjunto AS fk_conjunto, f.nom_conjuntousina,
    val_geracaolimitada, val_geracaoreferencia, cod_razaorestricao
FROM restriction_facts f
JOIN dim_conjunto c ON f.nom_conjuntousina IS NOT DISTINCT FROM c.nom_conjuntousina
