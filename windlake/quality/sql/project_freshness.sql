WITH spans AS (
    SELECT projeto, min(data_hora) AS earliest, max(data_hora) AS latest
    FROM (SELECT DISTINCT projeto FROM registered) LEFT JOIN generation_facts USING (projeto)
    GROUP BY ALL
)
SELECT *, strftime(latest, '%d/%m/%Y %H:%M') AS latest_label,
    coalesce(latest >= '2026-03-01', false) AS fresh
FROM spans
