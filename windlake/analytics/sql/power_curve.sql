SELECT core, floor(val_ventoverificado * 2) / 2 AS wind_bin, count(*) AS n_rows,
    avg(val_ventoverificado) AS mean_wind, avg(val_geracaoverificada) AS mean_mw,
    median(val_geracaoverificada) AS median_mw
FROM valid_rows
WHERE NOT restricted AND val_ventoverificado BETWEEN 0 AND 40 AND val_geracaoverificada IS NOT NULL
GROUP BY ALL
