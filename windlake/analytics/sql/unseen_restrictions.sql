SELECT nom_usina, din_instante, cod_razaorestricao, val_geracaolimitada / 2 AS energia_mwh_perdida
FROM restriction_rows ANTI JOIN portfolio USING (name_key, din_instante)
WHERE name_key IN (SELECT name_key FROM portfolio)
