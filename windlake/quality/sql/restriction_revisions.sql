WITH versions AS (
    SELECT * FROM raw_complexes WHERE name_key IS NOT NULL AND din_instante IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY name_key, din_instante, file_month
        ORDER BY val_geracaolimitada DESC NULLS LAST, val_geracaoreferencia DESC NULLS LAST,
            cod_razaorestricao DESC NULLS LAST)
)
SELECT name_key, din_instante,
    min(file_month) AS old_file_month, max(file_month) AS new_file_month,
    first(val_geracaolimitada ORDER BY file_month) AS old_limited,
    last(val_geracaolimitada ORDER BY file_month) AS new_limited,
    first(val_geracaoreferencia ORDER BY file_month) AS old_reference,
    last(val_geracaoreferencia ORDER BY file_month) AS new_reference,
    first(cod_razaorestricao ORDER BY file_month) AS old_reason,
    last(cod_razaorestricao ORDER BY file_month) AS new_reason
FROM versions GROUP BY name_key, din_instante
HAVING old_limited IS DISTINCT FROM new_limited OR old_reference IS DISTINCT FROM new_reference
    OR old_reason IS DISTINCT FROM new_reason
