WITH scored AS (
    SELECT *, val_geracaoestimada - val_geracaoverificada AS miss
    FROM valid_rows JOIN registered USING (core) WHERE NOT restricted
)
SELECT projeto, ano_mes, count(*) AS n_rows, avg(miss) AS bias_mw, avg(abs(miss)) AS mae_mw,
    sqrt(avg(miss * miss)) AS rmse_mw,
    sum(val_geracaoverificada) / nullif(sum(val_geracaoestimada), 0) AS performance_ratio
FROM scored WHERE miss IS NOT NULL GROUP BY ALL
