SELECT 'negative_generation' AS rule_name, ceg AS subject, data_hora,
    val_geracaoverificada AS observed, 0::DOUBLE AS limit_value
FROM generation_facts WHERE val_geracaoverificada < 0
UNION ALL
SELECT 'wind_out_of_range', ceg, data_hora, val_ventoverificado, if(val_ventoverificado < 0, 0, 40)
FROM generation_facts WHERE val_ventoverificado NOT BETWEEN 0 AND 40
UNION ALL
SELECT 'limit_over_reference', nom_conjuntousina, data_hora,
    val_geracaolimitada, val_geracaoreferencia
FROM restriction_facts WHERE val_geracaolimitada > val_geracaoreferencia
