SELECT projeto,
    first(nom_estado ORDER BY ceg) FILTER (nom_estado IS NOT NULL) AS nom_estado,
    first(id_subsistema ORDER BY ceg) FILTER (id_subsistema IS NOT NULL) AS id_subsistema
FROM dim_spe JOIN dim_conjunto ON fk_conjunto = id_conjunto GROUP BY projeto
