SELECT id_spe, ceg, projeto, fk_conjunto, nom_conjuntousina FROM dim_spe
