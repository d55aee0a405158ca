WITH arrivals AS (
    SELECT 'detalhamento' AS feed, ano_mes, file_month, row_number() OVER (
        PARTITION BY ceg, nom_conjuntousina, id_subsistema, din_instante, val_ventoverificado,
            flg_dadoventoinvalido, val_geracaoestimada, val_geracaoverificada
        ORDER BY file_month) AS copy_no
    FROM raw_plants
    UNION ALL
    SELECT 'usinas', ano_mes, file_month, row_number() OVER (
        PARTITION BY nom_usina, nom_estado, din_instante, val_geracaolimitada,
            val_geracaoreferencia, cod_razaorestricao
        ORDER BY file_month)
    FROM raw_complexes
),
loads AS (
    SELECT feed, ano_mes, strftime(file_month, '%Y-%m') AS load_month,
        count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_new
    FROM arrivals WHERE ano_mes IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * sum(n_new) OVER (PARTITION BY feed, ano_mes ORDER BY load_month)
    / sum(n_new) OVER (PARTITION BY feed, ano_mes) AS known_pct
FROM loads
