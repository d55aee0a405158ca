WITH slots AS (
    SELECT core, slot, ano_mes, max(val_geracaoverificada) AS mw
    FROM valid_rows WHERE val_geracaoverificada IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT later.core, later.ano_mes, later.mw - earlier.mw AS step
    FROM slots later JOIN slots earlier
        ON later.core = earlier.core AND later.slot = earlier.slot + INTERVAL 30 MINUTE
)
SELECT core, ano_mes, count(*) AS n_steps, max(step) AS max_step_mw, min(step) AS min_step_mw,
    avg(abs(step)) AS mean_abs_step_mw
FROM steps GROUP BY ALL
