WITH project_days AS (
    SELECT projeto, reading_date, sum(val_geracaoverificada) / 2 AS mwh
    FROM portfolio WHERE reading_date IS NOT NULL GROUP BY ALL
)
SELECT projeto, count(*) AS n_days, avg(mwh) AS mean_mwh, quantile_cont(mwh, 0.5) AS p50_mwh,
    quantile_cont(mwh, 0.25) AS p75_mwh, quantile_cont(mwh, 0.1) AS p90_mwh
FROM project_days GROUP BY ALL
