WITH unmatched AS (
    SELECT * FROM portfolio ANTI JOIN clean_complexes USING (name_key, din_instante)
    WHERE name_key IS NOT NULL AND din_instante IS NOT NULL
)
SELECT u.ceg, u.din_instante, latest.*
FROM unmatched u LEFT JOIN LATERAL (
    SELECT c.din_instante AS matched_instant,
        val_geracaolimitada, val_geracaoreferencia, cod_razaorestricao
    FROM clean_complexes c
    WHERE c.name_key = u.name_key
        AND c.din_instante BETWEEN u.din_instante - INTERVAL 60 MINUTE AND u.din_instante
    ORDER BY 1 DESC, 2 DESC, 3 DESC, 4 DESC NULLS LAST LIMIT 1
) latest ON true
