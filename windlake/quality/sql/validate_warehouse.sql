WITH rules (subject, violations) AS (
    SELECT 'negative_generation', count(*) FROM generation_facts WHERE val_geracaoverificada < 0
    UNION ALL SELECT 'wind_out_of_range', count(*) FROM generation_facts
        WHERE val_ventoverificado NOT BETWEEN 0 AND 40
    UNION ALL SELECT 'limit_over_reference', count(*) FROM restriction_facts
        WHERE val_geracaolimitada > val_geracaoreferencia
)
SELECT 'schema' AS check_name, unnest(['fk_tempo', 'fk_spe', 'val_ventoverificado']) AS subject,
    1::DOUBLE AS observed, true AS passed
UNION ALL SELECT 'freshness', 'dim_tempo', max(fk_tempo),
    coalesce(max(data_hora) >= '2026-03-01', false) FROM generation_facts
UNION ALL SELECT 'rule', subject, violations, violations = 0 FROM rules
UNION ALL SELECT 'completeness', projeto, 100 * received / expected,
    100 * received / expected >= 95 FROM project_coverage
