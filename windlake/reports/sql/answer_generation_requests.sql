WITH calls AS (SELECT * FROM report_calls WHERE report = 'generation'),
minutes AS (
    SELECT projeto, data_hora, sum(val_geracaoverificada) AS mw FROM generation_facts GROUP BY ALL
),
answers AS (
    SELECT request_id, year(data_hora)::INT AS ano, month(data_hora)::INT AS mes,
        CASE WHEN agregacao = 'diario' THEN day(data_hora)::INT END AS dia,
        sum(mw) AS geracao_total_mw
    FROM calls JOIN minutes USING (projeto)
    WHERE NOT bad_date AND data_hora BETWEEN period_start AND period_end GROUP BY ALL
)
SELECT request_id, CASE
        WHEN projeto IS NULL OR projeto NOT IN (SELECT projeto FROM minutes) THEN 'not_found'
        WHEN bad_date THEN 'bad_date' WHEN ano IS NULL THEN 'empty' ELSE 'ok'
    END AS status,
    ano, mes, dia, geracao_total_mw
FROM calls LEFT JOIN answers USING (request_id)
