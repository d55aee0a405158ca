WITH slots AS (
    SELECT projeto, slot, sum(val_geracaoverificada) AS slot_mw
    FROM portfolio WHERE slot IS NOT NULL GROUP BY ALL
)
SELECT *, sum(slot_mw) OVER last_day / 2 AS day_mwh, sum(slot_mw) OVER last_week / 2 AS week_mwh,
    count(*) OVER last_day AS day_slots
FROM slots
WINDOW last_day AS (PARTITION BY projeto ORDER BY slot RANGE INTERVAL (47 * 30) MINUTE PRECEDING),
    last_week AS (PARTITION BY projeto ORDER BY slot RANGE INTERVAL (335 * 30) MINUTE PRECEDING)
