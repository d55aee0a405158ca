WITH observed AS (
    SELECT core, slot, avg(val_geracaoverificada) AS mw
    FROM valid_rows WHERE val_geracaoverificada IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, lead(mw) OVER plant AS next_mw,
        date_diff('minute', slot, lead(slot) OVER plant) // 30 AS n_steps
    FROM observed WINDOW plant AS (PARTITION BY core ORDER BY slot)
)
SELECT core, slot, mw AS verified_mw, false AS filled FROM observed
UNION ALL
SELECT core, slot + step * INTERVAL 30 MINUTE, mw + (next_mw - mw) * step / n_steps, true
FROM (SELECT *, unnest(range(1, n_steps)) AS step FROM gaps WHERE n_steps <= 5)
