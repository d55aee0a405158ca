WITH totals AS (
    SELECT core, ano_mes, projeto, count(*) FILTER (restricted) AS n_restricted,
        sum(if(restricted, greatest(val_geracaoestimada - val_geracaoverificada, 0), 0)) / 2
            AS shortfall_mwh,
        sum(val_geracaoestimada) / 2 AS estimated_mwh
    FROM valid_rows JOIN registered USING (core)
    WHERE val_geracaoestimada IS NOT NULL AND val_geracaoverificada IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * shortfall_mwh / nullif(estimated_mwh, 0) AS loss_pct FROM totals
