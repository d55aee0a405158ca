WITH readings AS (
    SELECT *, flg_dadoventoinvalido IS DISTINCT FROM 0 AS dropped
    FROM distinct_plants JOIN registered USING (core) WHERE din_instante IS NOT NULL
)
SELECT core, ano_mes, projeto, count(*) AS n_rows, count(*) FILTER (dropped) AS n_dropped,
    100 * count(*) FILTER (dropped) / count(*) AS dropped_pct,
    coalesce(sum(val_geracaoverificada) FILTER (dropped), 0) / 2 AS dropped_mwh,
    coalesce(sum(val_geracaoverificada) FILTER (NOT dropped), 0) / 2 AS kept_mwh
FROM readings GROUP BY ALL
