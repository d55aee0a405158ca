SELECT id_conjunto, nom_conjuntousina, nom_estado, id_subsistema FROM dim_conjunto
