WITH latest AS (
    SELECT projeto, ano_mes,
        if(flg_dadoventoinvalido = 0, coalesce(val_geracaoverificada, 0), 0) AS mw
    FROM raw_plants JOIN registered USING (core)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY core, din_instante
        ORDER BY file_month DESC, val_geracaoverificada DESC NULLS LAST,
            val_geracaoestimada DESC NULLS LAST, val_ventoverificado DESC NULLS LAST,
            flg_dadoventoinvalido DESC NULLS LAST, ceg DESC)
),
settled AS (SELECT projeto, ano_mes, sum(mw) / 2 AS current_mwh FROM latest GROUP BY ALL),
cleaned AS (
    SELECT projeto, ano_mes, sum(val_geracaoverificada) / 2 AS clean_mwh FROM portfolio GROUP BY ALL
),
reported AS (
    SELECT projeto, ano_mes, sum(val_geracaoverificada) / 2 AS reported_mwh
    FROM generation_facts GROUP BY ALL
)
SELECT projeto, ano_mes, current_mwh, clean_mwh - current_mwh AS superseded_mwh,
    reported_mwh - clean_mwh AS multiplied_mwh, reported_mwh,
    100 * (reported_mwh - current_mwh) / nullif(current_mwh, 0) AS overcount_pct
FROM settled JOIN cleaned USING (projeto, ano_mes) JOIN reported USING (projeto, ano_mes)
