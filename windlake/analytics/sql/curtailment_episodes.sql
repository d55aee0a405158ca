WITH slots AS (
    SELECT name_key, cod_razaorestricao, slot, max(val_geracaolimitada) AS mw
    FROM restriction_rows GROUP BY ALL
),
runs AS (
    SELECT *, slot - INTERVAL 30 MINUTE
        * row_number() OVER (PARTITION BY name_key, cod_razaorestricao ORDER BY slot) AS run
    FROM slots
)
SELECT name_key, cod_razaorestricao, min(slot) AS started_at,
    max(slot) + INTERVAL 30 MINUTE AS ended_at,
    count(*) / 2 AS horas_restricao, sum(mw) / 2 AS energia_mwh_perdida
FROM runs GROUP BY name_key, cod_razaorestricao, run
