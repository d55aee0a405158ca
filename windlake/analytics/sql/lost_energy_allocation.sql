WITH weighted AS (
    SELECT name_key, din_instante, projeto, greatest(val_geracaoestimada, 0) AS weight
    FROM clean_plants LEFT JOIN registered USING (core)
),
shares AS (
    SELECT *,
        if(sum(weight) OVER peers > 0, weight / sum(weight) OVER peers, 1 / count(*) OVER peers)
            AS plant_share
    FROM weighted WINDOW peers AS (PARTITION BY name_key, din_instante)
)
SELECT projeto, ano_mes, cod_razaorestricao,
    sum(plant_share * val_geracaolimitada / 2) AS allocated_mwh
FROM restriction_rows JOIN shares USING (name_key, din_instante) GROUP BY ALL
