WITH losses AS (
    SELECT ano_mes, name_key, count(*) / 2 AS horas_restricao,
        sum(val_geracaolimitada) / 2 AS energia_mwh_perdida
    FROM restriction_rows GROUP BY ALL
)
SELECT ano_mes, (row_number() OVER (
        PARTITION BY ano_mes
        ORDER BY round(energia_mwh_perdida, 4) DESC, name_key))::INT AS rank_no,
    name_key, horas_restricao, energia_mwh_perdida
FROM losses QUALIFY rank_no <= 10
