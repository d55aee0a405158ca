WITH winds AS (
    SELECT core, slot, max(val_ventoverificado) AS wind_ms
    FROM valid_rows WHERE val_ventoverificado IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, slot - INTERVAL 30 MINUTE
        * row_number() OVER (PARTITION BY core, wind_ms ORDER BY slot) AS run
    FROM winds
)
SELECT core, min(slot) AS started_at, max(slot) + INTERVAL 30 MINUTE AS ended_at,
    count(*) AS n_slots, wind_ms
FROM runs GROUP BY core, wind_ms, run HAVING n_slots >= 6
