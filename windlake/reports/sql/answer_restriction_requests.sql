WITH calls AS (
    SELECT * REPLACE (coalesce(projeto, '') AS projeto) FROM report_calls
    WHERE report = 'restrictions'
),
selected AS (
    SELECT * FROM project_restriction_facts WHERE projeto <> ''
    UNION ALL SELECT '', * FROM restriction_facts
),
answers AS (
    SELECT request_id, cod_razaorestricao, count(*) / 2 AS horas_restricao,
        sum(val_geracaolimitada) / 2 AS energia_mwh_perdida
    FROM calls JOIN selected USING (projeto)
    WHERE NOT bad_date AND cod_razaorestricao IS NOT NULL
        AND data_hora BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT request_id, CASE
        WHEN projeto <> '' AND projeto NOT IN (SELECT projeto FROM selected) THEN 'not_found'
        WHEN bad_date THEN 'bad_date' WHEN horas_restricao IS NULL THEN 'empty' ELSE 'ok'
    END AS status,
    cod_razaorestricao, horas_restricao, energia_mwh_perdida
FROM calls LEFT JOIN answers USING (request_id)
