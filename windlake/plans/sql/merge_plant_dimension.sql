WITH plants AS (
    SELECT ceg, projeto, min(din_instante) AS first_seen, max(din_instante) AS last_seen,
        bool_or(file_month < '2026-03-01') AS in_old, bool_or(file_month >= '2026-03-01') AS in_new
    FROM raw_plants JOIN registered USING (core) WHERE flg_dadoventoinvalido = 0 GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY in_old DESC, ceg) AS id_spe FROM plants)
SELECT ceg, projeto, CASE WHEN in_old THEN id_spe END AS old_id, id_spe, first_seen, last_seen,
    CASE WHEN NOT in_old THEN 'inserted' WHEN in_new THEN 'matched' ELSE 'retained' END AS outcome
FROM numbered
