WITH candidates (kind, subject, value) AS (
    SELECT 'plant_complexes', ceg, nom_conjuntousina FROM generation_facts
    UNION ALL SELECT 'complex_states', nom_conjuntousina, nom_estado FROM generation_facts
    UNION ALL SELECT 'complex_subsystems', nom_conjuntousina, id_subsistema FROM generation_facts
    UNION ALL SELECT 'time_key', fk_tempo::VARCHAR, din_instante::VARCHAR FROM generation_facts
)
SELECT kind, subject, count(DISTINCT value) AS n_values
FROM candidates WHERE subject IS NOT NULL GROUP BY ALL HAVING n_values > 1
